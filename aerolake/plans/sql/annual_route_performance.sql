-- Yearly KPIs of each directed route over typed raw flights.
WITH {flights}
SELECT flight_year, route, origin_code, destination_code,
  count(*) AS number_of_flights,
  CAST(round(CAST(CAST(avg(CASE WHEN NOT is_cancelled THEN arr_min END) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_arrival_delay,
  CAST(round(CAST(CAST(avg(distance) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_distance_travelled,
  count(*) FILTER (WHERE is_arrival_delayed) AS total_delayed_flights,
  CAST(sum(on_time_flight) AS BIGINT) AS total_on_time_flights,
  count(DISTINCT airline_code) AS number_of_airlines_on_route,
  CAST(round(CAST(CAST(CAST(sum(on_time_flight) AS DOUBLE) / nullif(count(*), 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS on_time_percentage_airline_percentage
FROM flights
GROUP BY flight_year, route, origin_code, destination_code
