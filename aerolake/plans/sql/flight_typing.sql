-- The 37 Silver fields typed: ISO dates, integers cut toward zero, decimals as doubles, text unchanged.
SELECT
  CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS FlightDate,
  Reporting_Airline, IATA_CODE_Reporting_Airline, Tail_Number, Flight_Number_Reporting_Airline, Origin,
  OriginCityName, OriginState, Dest, DestCityName, DestState, CancellationCode, year, month,
  CASE WHEN regexp_full_match(trim(CRSDepTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(CRSDepTime) AS DECIMAL(38, 9))) AS INTEGER) END AS CRSDepTime,
  CASE WHEN regexp_full_match(trim(DepTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(DepTime) AS DECIMAL(38, 9))) AS INTEGER) END AS DepTime,
  CASE WHEN regexp_full_match(trim(CRSArrTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(CRSArrTime) AS DECIMAL(38, 9))) AS INTEGER) END AS CRSArrTime,
  CASE WHEN regexp_full_match(trim(ArrTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(ArrTime) AS DECIMAL(38, 9))) AS INTEGER) END AS ArrTime,
  CASE WHEN regexp_full_match(trim(DepDel15), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(DepDel15) AS DECIMAL(38, 9))) AS INTEGER) END AS DepDel15,
  CASE WHEN regexp_full_match(trim(DepartureDelayGroups), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(DepartureDelayGroups) AS DECIMAL(38, 9))) AS INTEGER) END AS DepartureDelayGroups,
  CASE WHEN regexp_full_match(trim(ArrivalDelayGroups), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(ArrivalDelayGroups) AS DECIMAL(38, 9))) AS INTEGER) END AS ArrivalDelayGroups,
  CASE WHEN regexp_full_match(trim(Cancelled), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Cancelled) AS DECIMAL(38, 9))) AS INTEGER) END AS Cancelled,
  CASE WHEN regexp_full_match(trim(Diverted), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Diverted) AS DECIMAL(38, 9))) AS INTEGER) END AS Diverted,
  CASE WHEN regexp_full_match(trim(Flights), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Flights) AS DECIMAL(38, 9))) AS INTEGER) END AS Flights,
  CASE WHEN regexp_full_match(trim(DistanceGroup), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(DistanceGroup) AS DECIMAL(38, 9))) AS INTEGER) END AS DistanceGroup,
  CASE WHEN regexp_full_match(trim(DepDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(DepDelay) AS DOUBLE) END AS DepDelay,
  CASE WHEN regexp_full_match(trim(DepDelayMinutes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(DepDelayMinutes) AS DOUBLE) END AS DepDelayMinutes,
  CASE WHEN regexp_full_match(trim(ArrDelayMinutes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(ArrDelayMinutes) AS DOUBLE) END AS ArrDelayMinutes,
  CASE WHEN regexp_full_match(trim(CRSElapsedTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(CRSElapsedTime) AS DOUBLE) END AS CRSElapsedTime,
  CASE WHEN regexp_full_match(trim(ActualElapsedTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(ActualElapsedTime) AS DOUBLE) END AS ActualElapsedTime,
  CASE WHEN regexp_full_match(trim(AirTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(AirTime) AS DOUBLE) END AS AirTime,
  CASE WHEN regexp_full_match(trim(Distance), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(Distance) AS DOUBLE) END AS Distance,
  CASE WHEN regexp_full_match(trim(CarrierDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(CarrierDelay) AS DOUBLE) END AS CarrierDelay,
  CASE WHEN regexp_full_match(trim(WeatherDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(WeatherDelay) AS DOUBLE) END AS WeatherDelay,
  CASE WHEN regexp_full_match(trim(NASDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(NASDelay) AS DOUBLE) END AS NASDelay,
  CASE WHEN regexp_full_match(trim(SecurityDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(SecurityDelay) AS DOUBLE) END AS SecurityDelay,
  CASE WHEN regexp_full_match(trim(LateAircraftDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(LateAircraftDelay) AS DOUBLE) END AS LateAircraftDelay
FROM ontime_raw
