-- Per flight year: rows, flights in the route KPIs, departures in the airport KPIs and the difference.
WITH {flights}
, a AS (
  SELECT iata FROM airport_records WHERE country = 'US' AND iata IS NOT NULL AND length(iata) > 0 GROUP BY iata
), y AS (SELECT flight_year, count(*) AS silver_rows FROM flights GROUP BY flight_year),
r AS (SELECT flight_year, count(*) AS route_flights FROM flights GROUP BY flight_year),
d AS (SELECT flight_year, count(*) AS airport_departures FROM flights JOIN a ON flights.origin_code = a.iata GROUP BY flight_year)
SELECT y.flight_year, y.silver_rows, coalesce(r.route_flights, 0) AS route_flights,
  coalesce(d.airport_departures, 0) AS airport_departures, y.silver_rows - coalesce(d.airport_departures, 0) AS unmatched_departures
FROM y LEFT JOIN r ON y.flight_year IS NOT DISTINCT FROM r.flight_year
LEFT JOIN d ON y.flight_year IS NOT DISTINCT FROM d.flight_year
