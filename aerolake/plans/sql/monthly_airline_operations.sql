-- Flight, delay, cancellation and diversion counts and rates per airline and month.
WITH {flights}
SELECT flight_year, flight_month, airline_code, Reporting_Airline AS reporting_airline,
  count(*) AS total_flights,
  count(*) FILTER (WHERE is_arrival_delayed) AS delayed_flights,
  count(*) FILTER (WHERE is_cancelled) AS total_flights_cancelled,
  count(*) FILTER (WHERE is_diverted) AS total_diverted,
  CAST(round(CAST(CAST(avg(CASE WHEN NOT is_cancelled THEN arr_min END) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_arr_delay_minutes,
  CAST(round(CAST(CAST(CAST(sum(on_time_flight) AS DOUBLE) / nullif(count(*), 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS on_time_flight_percentage,
  CAST(round(CAST(CAST(CAST(count(*) FILTER (WHERE is_cancelled) AS DOUBLE) / nullif(count(*), 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS cancelled_flight_percentage
FROM flights
GROUP BY flight_year, flight_month, airline_code, Reporting_Airline
