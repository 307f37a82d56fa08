-- Gold 1: average and total distance per year, month, carrier code and reporting airline.
WITH {flights}
SELECT flight_year, flight_month, airline_code, Reporting_Airline AS reporting_airline,
  CAST(round(CAST(CAST(avg(distance) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_distance_travelled,
  CAST(round(CAST(CAST(sum(distance) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_distance_travelled
FROM flights
GROUP BY flight_year, flight_month, airline_code, Reporting_Airline
