-- Every value of folder year 2021 that a strictly typed read rejects.
WITH y AS (SELECT * FROM ontime_raw WHERE year = 2021)
SELECT source_file, 'FlightDate' AS column_name, FlightDate AS value FROM y
WHERE FlightDate IS NOT NULL AND FlightDate <> '' AND (NOT regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(FlightDate AS DATE) IS NULL)
UNION ALL SELECT source_file, 'CRSDepTime', CRSDepTime FROM y WHERE CRSDepTime IS NOT NULL AND CRSDepTime <> '' AND NOT regexp_full_match(CRSDepTime, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'DepTime', DepTime FROM y WHERE DepTime IS NOT NULL AND DepTime <> '' AND NOT regexp_full_match(DepTime, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'CRSArrTime', CRSArrTime FROM y WHERE CRSArrTime IS NOT NULL AND CRSArrTime <> '' AND NOT regexp_full_match(CRSArrTime, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'ArrTime', ArrTime FROM y WHERE ArrTime IS NOT NULL AND ArrTime <> '' AND NOT regexp_full_match(ArrTime, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'DepDel15', DepDel15 FROM y WHERE DepDel15 IS NOT NULL AND DepDel15 <> '' AND NOT regexp_full_match(DepDel15, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'DepartureDelayGroups', DepartureDelayGroups FROM y WHERE DepartureDelayGroups IS NOT NULL AND DepartureDelayGroups <> '' AND NOT regexp_full_match(DepartureDelayGroups, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'ArrivalDelayGroups', ArrivalDelayGroups FROM y WHERE ArrivalDelayGroups IS NOT NULL AND ArrivalDelayGroups <> '' AND NOT regexp_full_match(ArrivalDelayGroups, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'Cancelled', Cancelled FROM y WHERE Cancelled IS NOT NULL AND Cancelled <> '' AND NOT regexp_full_match(Cancelled, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'Diverted', Diverted FROM y WHERE Diverted IS NOT NULL AND Diverted <> '' AND NOT regexp_full_match(Diverted, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'Flights', Flights FROM y WHERE Flights IS NOT NULL AND Flights <> '' AND NOT regexp_full_match(Flights, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'DistanceGroup', DistanceGroup FROM y WHERE DistanceGroup IS NOT NULL AND DistanceGroup <> '' AND NOT regexp_full_match(DistanceGroup, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'DepDelay', DepDelay FROM y WHERE DepDelay IS NOT NULL AND DepDelay <> '' AND NOT regexp_full_match(DepDelay, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'DepDelayMinutes', DepDelayMinutes FROM y WHERE DepDelayMinutes IS NOT NULL AND DepDelayMinutes <> '' AND NOT regexp_full_match(DepDelayMinutes, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'ArrDelayMinutes', ArrDelayMinutes FROM y WHERE ArrDelayMinutes IS NOT NULL AND ArrDelayMinutes <> '' AND NOT regexp_full_match(ArrDelayMinutes, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'CRSElapsedTime', CRSElapsedTime FROM y WHERE CRSElapsedTime IS NOT NULL AND CRSElapsedTime <> '' AND NOT regexp_full_match(CRSElapsedTime, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'ActualElapsedTime', ActualElapsedTime FROM y WHERE ActualElapsedTime IS NOT NULL AND ActualElapsedTime <> '' AND NOT regexp_full_match(ActualElapsedTime, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'AirTime', AirTime FROM y WHERE AirTime IS NOT NULL AND AirTime <> '' AND NOT regexp_full_match(AirTime, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'Distance', Distance FROM y WHERE Distance IS NOT NULL AND Distance <> '' AND NOT regexp_full_match(Distance, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'CarrierDelay', CarrierDelay FROM y WHERE CarrierDelay IS NOT NULL AND CarrierDelay <> '' AND NOT regexp_full_match(CarrierDelay, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'WeatherDelay', WeatherDelay FROM y WHERE WeatherDelay IS NOT NULL AND WeatherDelay <> '' AND NOT regexp_full_match(WeatherDelay, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'NASDelay', NASDelay FROM y WHERE NASDelay IS NOT NULL AND NASDelay <> '' AND NOT regexp_full_match(NASDelay, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'SecurityDelay', SecurityDelay FROM y WHERE SecurityDelay IS NOT NULL AND SecurityDelay <> '' AND NOT regexp_full_match(SecurityDelay, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL SELECT source_file, 'LateAircraftDelay', LateAircraftDelay FROM y WHERE LateAircraftDelay IS NOT NULL AND LateAircraftDelay <> '' AND NOT regexp_full_match(LateAircraftDelay, '[+-]?[0-9]+(\.[0-9]+)?')
