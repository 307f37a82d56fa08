-- Flights neither cancelled nor arrival-delayed, and all flights.
WITH {flights}
SELECT count(*) FILTER (WHERE NOT is_cancelled AND NOT is_arrival_delayed) AS clean_flights, count(*) AS total_flights
FROM flights
