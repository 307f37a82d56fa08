-- Data rows per source file; a file passes above 400000 rows.
SELECT source_file, count(*) AS data_rows, count(*) > 400000 AS passes FROM ontime_raw GROUP BY source_file
