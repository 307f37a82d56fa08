-- The ten routes of each year with the highest average arrival delay, ties by route.
WITH {flights}
, r AS (
  SELECT flight_year, route, origin_code, destination_code, count(*) AS number_of_flights,
    CAST(round(CAST(CAST(avg(CASE WHEN NOT is_cancelled THEN arr_min END) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_arrival_delay
  FROM flights GROUP BY flight_year, route, origin_code, destination_code
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY flight_year ORDER BY avg_arrival_delay DESC, route, origin_code, destination_code) AS INTEGER) AS route_rank
  FROM r WHERE avg_arrival_delay IS NOT NULL
)
SELECT flight_year, route_rank, route, origin_code, destination_code, number_of_flights, avg_arrival_delay
FROM k WHERE route_rank <= 10
