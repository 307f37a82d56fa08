-- Per landed CSV: loaded or pending, load count and time, and rows in the file.
WITH p AS (SELECT DISTINCT path FROM landing_listing WHERE ends_with(path, '.csv')),
h AS (SELECT path, count(*) AS n, max(loaded_at) AS last_loaded_at FROM load_history WHERE target = 'bronze' GROUP BY path),
r AS (SELECT source_file, count(*) AS n FROM ontime_raw GROUP BY source_file)
SELECT p.path, CASE WHEN h.n > 0 THEN 'loaded' ELSE 'pending' END AS status,
  coalesce(h.n, 0) AS times_loaded, h.last_loaded_at, coalesce(r.n, 0) AS rows_in_file
FROM p LEFT JOIN h ON p.path = h.path LEFT JOIN r ON p.path = r.source_file
