-- Monthly files by name, with the year and two-digit month folders taken from the name.
WITH n AS (SELECT source_file, regexp_extract(source_file, '([^/]*)$', 1) AS name FROM ontime_raw)
SELECT source_file,
  regexp_extract(name, '1987_present_([0-9]{4})_([0-9]{1,2})\.csv$', 1) AS year_folder,
  lpad(regexp_extract(name, '1987_present_([0-9]{4})_([0-9]{1,2})\.csv$', 2), 2, '0') AS month_folder,
  count(*) AS rows
FROM n WHERE regexp_matches(name, '1987_present_([0-9]{4})_([0-9]{1,2})\.csv$')
GROUP BY 1, 2, 3
