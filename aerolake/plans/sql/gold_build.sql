-- Rows of each of the four Gold tables.
SELECT 'gold_airline' AS table_name, count(*) AS rows FROM (
WITH {flights}
SELECT flight_year, flight_month, airline_code, Reporting_Airline AS reporting_airline,
  CAST(round(CAST(CAST(avg(distance) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_distance_travelled,
  CAST(round(CAST(CAST(sum(distance) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_distance_travelled
FROM flights
GROUP BY flight_year, flight_month, airline_code, Reporting_Airline
)
UNION ALL
SELECT 'gold_route_kpi' AS table_name, count(*) AS rows FROM (
WITH f AS (
  SELECT
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS fdate,
    Reporting_Airline,
    upper(IATA_CODE_Reporting_Airline) AS airline_code,
    upper(Origin) AS origin_code,
    upper(Dest) AS destination_code,
    CASE WHEN regexp_full_match(trim(Cancelled), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Cancelled) AS DECIMAL(38, 9))) AS INTEGER) END AS cancelled_i,
    CASE WHEN regexp_full_match(trim(Diverted), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Diverted) AS DECIMAL(38, 9))) AS INTEGER) END AS diverted_i,
    CASE WHEN regexp_full_match(trim(DepDel15), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(DepDel15) AS DECIMAL(38, 9))) AS INTEGER) END AS depdel15_i,
    CASE WHEN regexp_full_match(trim(ArrivalDelayGroups), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(ArrivalDelayGroups) AS DECIMAL(38, 9))) AS INTEGER) END AS arrgroups_i,
    CASE WHEN regexp_full_match(trim(ArrDelayMinutes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(ArrDelayMinutes) AS DOUBLE) END AS arr_min,
    CASE WHEN regexp_full_match(trim(DepDelayMinutes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(DepDelayMinutes) AS DOUBLE) END AS dep_min,
    CASE WHEN regexp_full_match(trim(Distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(Distance) AS DOUBLE) END AS distance,
    CASE WHEN regexp_full_match(trim(AirTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(AirTime) AS DOUBLE) END AS air_time,
    CASE WHEN regexp_full_match(trim(WeatherDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(WeatherDelay) AS DOUBLE) END AS weather,
    CASE WHEN regexp_full_match(trim(CarrierDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(CarrierDelay) AS DOUBLE) END AS carrier,
    CASE WHEN regexp_full_match(trim(SecurityDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(SecurityDelay) AS DOUBLE) END AS security,
    CASE WHEN regexp_full_match(trim(LateAircraftDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(LateAircraftDelay) AS DOUBLE) END AS late_aircraft
  FROM ontime_raw
), g AS (
  SELECT *,
    CAST(year(fdate) AS BIGINT) AS flight_year,
    CAST(month(fdate) AS BIGINT) AS flight_month,
    coalesce(cancelled_i = 1, false) AS is_cancelled,
    coalesce(diverted_i = 1, false) AS is_diverted,
    coalesce(depdel15_i = 1, false) AS is_departure_delayed,
    coalesce(arrgroups_i > 0, false) AS is_arrival_delayed
  FROM f
), flights AS (
  SELECT *,
    CASE WHEN NOT is_cancelled AND NOT is_arrival_delayed THEN 1 ELSE 0 END AS on_time_flight,
    CASE WHEN NOT is_cancelled AND NOT is_departure_delayed THEN 1 ELSE 0 END AS departure_on_time_flight,
    concat_ws('-', origin_code, destination_code) AS route
  FROM g
)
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
)
UNION ALL
SELECT 'gold_airport_departure_kpi' AS table_name, count(*) AS rows FROM (
WITH f AS (
  SELECT
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS fdate,
    Reporting_Airline,
    upper(IATA_CODE_Reporting_Airline) AS airline_code,
    upper(Origin) AS origin_code,
    upper(Dest) AS destination_code,
    CASE WHEN regexp_full_match(trim(Cancelled), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Cancelled) AS DECIMAL(38, 9))) AS INTEGER) END AS cancelled_i,
    CASE WHEN regexp_full_match(trim(Diverted), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Diverted) AS DECIMAL(38, 9))) AS INTEGER) END AS diverted_i,
    CASE WHEN regexp_full_match(trim(DepDel15), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(DepDel15) AS DECIMAL(38, 9))) AS INTEGER) END AS depdel15_i,
    CASE WHEN regexp_full_match(trim(ArrivalDelayGroups), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(ArrivalDelayGroups) AS DECIMAL(38, 9))) AS INTEGER) END AS arrgroups_i,
    CASE WHEN regexp_full_match(trim(ArrDelayMinutes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(ArrDelayMinutes) AS DOUBLE) END AS arr_min,
    CASE WHEN regexp_full_match(trim(DepDelayMinutes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(DepDelayMinutes) AS DOUBLE) END AS dep_min,
    CASE WHEN regexp_full_match(trim(Distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(Distance) AS DOUBLE) END AS distance,
    CASE WHEN regexp_full_match(trim(AirTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(AirTime) AS DOUBLE) END AS air_time,
    CASE WHEN regexp_full_match(trim(WeatherDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(WeatherDelay) AS DOUBLE) END AS weather,
    CASE WHEN regexp_full_match(trim(CarrierDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(CarrierDelay) AS DOUBLE) END AS carrier,
    CASE WHEN regexp_full_match(trim(SecurityDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(SecurityDelay) AS DOUBLE) END AS security,
    CASE WHEN regexp_full_match(trim(LateAircraftDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(LateAircraftDelay) AS DOUBLE) END AS late_aircraft
  FROM ontime_raw
), g AS (
  SELECT *,
    CAST(year(fdate) AS BIGINT) AS flight_year,
    CAST(month(fdate) AS BIGINT) AS flight_month,
    coalesce(cancelled_i = 1, false) AS is_cancelled,
    coalesce(diverted_i = 1, false) AS is_diverted,
    coalesce(depdel15_i = 1, false) AS is_departure_delayed,
    coalesce(arrgroups_i > 0, false) AS is_arrival_delayed
  FROM f
), flights AS (
  SELECT *,
    CASE WHEN NOT is_cancelled AND NOT is_arrival_delayed THEN 1 ELSE 0 END AS on_time_flight,
    CASE WHEN NOT is_cancelled AND NOT is_departure_delayed THEN 1 ELSE 0 END AS departure_on_time_flight,
    concat_ws('-', origin_code, destination_code) AS route
  FROM g
)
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
)
UNION ALL
SELECT 'gold_delay_cause' AS table_name, count(*) AS rows FROM (
WITH f AS (
  SELECT
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS fdate,
    Reporting_Airline,
    upper(IATA_CODE_Reporting_Airline) AS airline_code,
    upper(Origin) AS origin_code,
    upper(Dest) AS destination_code,
    CASE WHEN regexp_full_match(trim(Cancelled), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Cancelled) AS DECIMAL(38, 9))) AS INTEGER) END AS cancelled_i,
    CASE WHEN regexp_full_match(trim(Diverted), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Diverted) AS DECIMAL(38, 9))) AS INTEGER) END AS diverted_i,
    CASE WHEN regexp_full_match(trim(DepDel15), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(DepDel15) AS DECIMAL(38, 9))) AS INTEGER) END AS depdel15_i,
    CASE WHEN regexp_full_match(trim(ArrivalDelayGroups), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(ArrivalDelayGroups) AS DECIMAL(38, 9))) AS INTEGER) END AS arrgroups_i,
    CASE WHEN regexp_full_match(trim(ArrDelayMinutes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(ArrDelayMinutes) AS DOUBLE) END AS arr_min,
    CASE WHEN regexp_full_match(trim(DepDelayMinutes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(DepDelayMinutes) AS DOUBLE) END AS dep_min,
    CASE WHEN regexp_full_match(trim(Distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(Distance) AS DOUBLE) END AS distance,
    CASE WHEN regexp_full_match(trim(AirTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(AirTime) AS DOUBLE) END AS air_time,
    CASE WHEN regexp_full_match(trim(WeatherDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(WeatherDelay) AS DOUBLE) END AS weather,
    CASE WHEN regexp_full_match(trim(CarrierDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(CarrierDelay) AS DOUBLE) END AS carrier,
    CASE WHEN regexp_full_match(trim(SecurityDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(SecurityDelay) AS DOUBLE) END AS security,
    CASE WHEN regexp_full_match(trim(LateAircraftDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(LateAircraftDelay) AS DOUBLE) END AS late_aircraft
  FROM ontime_raw
), g AS (
  SELECT *,
    CAST(year(fdate) AS BIGINT) AS flight_year,
    CAST(month(fdate) AS BIGINT) AS flight_month,
    coalesce(cancelled_i = 1, false) AS is_cancelled,
    coalesce(diverted_i = 1, false) AS is_diverted,
    coalesce(depdel15_i = 1, false) AS is_departure_delayed,
    coalesce(arrgroups_i > 0, false) AS is_arrival_delayed
  FROM f
), flights AS (
  SELECT *,
    CASE WHEN NOT is_cancelled AND NOT is_arrival_delayed THEN 1 ELSE 0 END AS on_time_flight,
    CASE WHEN NOT is_cancelled AND NOT is_departure_delayed THEN 1 ELSE 0 END AS departure_on_time_flight,
    concat_ws('-', origin_code, destination_code) AS route
  FROM g
)
, t AS (
  SELECT flight_year, flight_month, airline_code,
    CAST(round(CAST(CAST(sum(arr_min) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_minutes_delayed,
    CAST(round(CAST(CAST(sum(weather) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_weather_delayed_minutes,
    CAST(round(CAST(CAST(sum(carrier) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_carrier_delayed_minutes,
    CAST(round(CAST(CAST(sum(security) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_security_delayed_minutes,
    CAST(round(CAST(CAST(sum(late_aircraft) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_late_aircraft_delayed_minutes
  FROM flights
  WHERE NOT is_cancelled AND arr_min > 0
  GROUP BY flight_year, flight_month, airline_code
)
SELECT *,
  CAST(round(CAST(CAST(CAST(total_weather_delayed_minutes AS DOUBLE) / nullif(total_minutes_delayed, 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS weather_delay_percentage,
  CAST(round(CAST(CAST(CAST(total_carrier_delayed_minutes AS DOUBLE) / nullif(total_minutes_delayed, 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS carrier_delay_percentage,
  CAST(round(CAST(CAST(CAST(total_security_delayed_minutes AS DOUBLE) / nullif(total_minutes_delayed, 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS security_delay_percentage,
  CAST(round(CAST(CAST(CAST(total_late_aircraft_delayed_minutes AS DOUBLE) / nullif(total_minutes_delayed, 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS late_aircraft_delay_percentage
FROM t
)
