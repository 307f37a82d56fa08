-- Monthly files of the listing with no Bronze load recorded.
WITH m AS (
  SELECT path, max(modified_at) AS modified_at,
    regexp_extract(regexp_extract(path, '([^/]*)$', 1), '1987_present_([0-9]{4})_([0-9]{1,2})\.csv$', 1) AS y,
    regexp_extract(regexp_extract(path, '([^/]*)$', 1), '1987_present_([0-9]{4})_([0-9]{1,2})\.csv$', 2) AS mo
  FROM landing_listing
  WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '1987_present_([0-9]{4})_([0-9]{1,2})\.csv$')
  GROUP BY path
)
SELECT path, CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month, modified_at
FROM m WHERE path NOT IN (SELECT path FROM load_history WHERE target = 'bronze')
