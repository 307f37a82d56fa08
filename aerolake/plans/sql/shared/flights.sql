-- Typed flights with the derived columns that the KPI tables count by.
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
