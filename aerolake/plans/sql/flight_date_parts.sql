-- Year, month, quarter and day of week (Sunday 1) of each typed flight date.
WITH t AS (
  SELECT FlightDate, CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS d
  FROM ontime_raw
)
SELECT FlightDate, CAST(year(d) AS INTEGER) AS flight_year, CAST(month(d) AS INTEGER) AS flight_month,
  CAST(quarter(d) AS INTEGER) AS flight_quarter, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week
FROM t
