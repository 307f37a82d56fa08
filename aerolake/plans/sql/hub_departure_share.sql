-- Departures per origin airport and month, with the share of the month's departures.
WITH {flights}
, a AS (
  SELECT flight_year, flight_month, origin_code, count(*) AS departures FROM flights GROUP BY 1, 2, 3
)
SELECT flight_year, flight_month, origin_code, departures,
  CAST(round(CAST(CAST(CAST(departures AS DOUBLE) / nullif(sum(departures) OVER (PARTITION BY flight_year, flight_month), 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS share_of_month_percentage
FROM a
