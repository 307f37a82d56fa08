-- Files under drop/: one row per path with its latest listing.
SELECT path, arg_max(size_bytes, modified_at) AS size_bytes, max(modified_at) AS modified_at
FROM landing_listing WHERE starts_with(path, 'drop/') GROUP BY path
