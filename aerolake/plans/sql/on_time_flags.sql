-- 0/1 arrival and departure on-time flags; cancelled flights are never on time.
WITH t AS (
  SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest,
    coalesce(CASE WHEN regexp_full_match(trim(Cancelled), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Cancelled) AS DECIMAL(38, 9))) AS INTEGER) END = 1, false) AS c,
    coalesce(CASE WHEN regexp_full_match(trim(DepDel15), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(DepDel15) AS DECIMAL(38, 9))) AS INTEGER) END = 1, false) AS dd,
    coalesce(CASE WHEN regexp_full_match(trim(ArrivalDelayGroups), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(ArrivalDelayGroups) AS DECIMAL(38, 9))) AS INTEGER) END > 0, false) AS ad
  FROM ontime_raw
)
SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest,
  CAST(NOT c AND NOT ad AS INTEGER) AS on_time_flight, CAST(NOT c AND NOT dd AS INTEGER) AS departure_on_time_flight
FROM t
