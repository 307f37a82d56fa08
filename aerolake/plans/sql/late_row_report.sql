-- Rows filed under a folder month other than the month flown.
WITH t AS (
  SELECT year, month, CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS d
  FROM ontime_raw
)
SELECT year, month, CAST(year(d) AS INTEGER) AS flight_year, CAST(month(d) AS INTEGER) AS flight_month, count(*) AS rows
FROM t
WHERE d IS NOT NULL AND (year(d) <> year OR month(d) <> month)
GROUP BY 1, 2, 3, 4
