-- Airlines ranked within each year and month by on-time share, highest first.
WITH {flights}
, o AS (
  SELECT flight_year, flight_month, airline_code, Reporting_Airline AS reporting_airline, count(*) AS total_flights,
    CAST(round(CAST(CAST(CAST(sum(on_time_flight) AS DOUBLE) / nullif(count(*), 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS on_time_flight_percentage
  FROM flights GROUP BY flight_year, flight_month, airline_code, Reporting_Airline
)
SELECT *, CAST(rank() OVER (PARTITION BY flight_year, flight_month ORDER BY on_time_flight_percentage DESC NULLS LAST) AS INTEGER) AS on_time_rank
FROM o
