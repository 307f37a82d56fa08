-- Share of each flight month's rows that had arrived by each age of the month, in calendar months.
WITH arrivals AS (
  SELECT path, min(modified_at) AT TIME ZONE 'UTC' AS arrived FROM landing_listing GROUP BY path
), f AS (
  SELECT source_file,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS fdate
  FROM ontime_raw
), a AS (
  SELECT CAST(year(fdate) AS INTEGER) AS flight_year, CAST(month(fdate) AS INTEGER) AS flight_month,
    datediff('month', fdate, CAST(arrived AS DATE)) AS age_months, count(*) AS rows_arrived
  FROM f JOIN arrivals ON source_file = path WHERE fdate IS NOT NULL
  GROUP BY ALL
)
SELECT *, sum(rows_arrived) OVER (PARTITION BY flight_year, flight_month ORDER BY age_months) AS rows_known,
  sum(rows_arrived) OVER (PARTITION BY flight_year, flight_month ORDER BY age_months)
    / sum(rows_arrived) OVER (PARTITION BY flight_year, flight_month) * 100 AS known_percentage
FROM a
