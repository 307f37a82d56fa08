-- Monthly departure KPIs of each known US origin airport (one airport per IATA code, lowest ICAO).
WITH {flights}
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY iata ORDER BY icao ASC NULLS LAST, lat, lon, name, city, state, code, elevation, tz) AS rn
  FROM airport_records
  WHERE country = 'US' AND iata IS NOT NULL AND length(iata) > 0
), a AS (SELECT * FROM ranked WHERE rn = 1)
SELECT flight_year, flight_month, origin_code, a.name, a.city, a.state, a.lon, a.lat,
  count(*) AS total_departure,
  count(*) FILTER (WHERE is_cancelled) AS total_cancelled_departure,
  CAST(round(CAST(CAST(avg(CASE WHEN NOT is_cancelled THEN dep_min END) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_delayed_departure,
  CAST(sum(departure_on_time_flight) AS BIGINT) AS total_on_time_departure,
  CAST(round(CAST(CAST(avg(distance) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_route_distance,
  count(*) AS number_of_flights_operating,
  CAST(round(CAST(CAST(avg(CASE WHEN NOT is_cancelled THEN air_time END) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_airtime,
  CAST(round(CAST(CAST(CAST(sum(departure_on_time_flight) AS DOUBLE) / nullif(count(*), 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS departure_on_time_percentage,
  concat_ws('-', CAST(flight_year AS VARCHAR), CAST(flight_month AS VARCHAR)) AS year_month
FROM flights JOIN a ON flights.origin_code = a.iata
GROUP BY flight_year, flight_month, origin_code, a.name, a.city, a.state, a.lon, a.lat
