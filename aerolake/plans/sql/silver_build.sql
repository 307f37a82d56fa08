-- Rows per folder year and month: Silver keeps every input row.
SELECT year, month, count(*) AS silver_rows FROM ontime_raw GROUP BY year, month
