-- Each flight's last reported outcome; flights are told apart by numbers, not by the codes that files write differently.
WITH r AS (
  SELECT *,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE)
         WHEN regexp_full_match(FlightDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( .*)?')
         THEN CAST(try_strptime(split_part(FlightDate, ' ', 1), '%m/%d/%Y') AS DATE) END AS flight_date,
    trim(Flight_Number_Reporting_Airline) AS flight_number,
    coalesce(trunc(TRY_CAST(trim(Cancelled) AS DECIMAL(38, 9))) = 1, false) AS was_cancelled,
    TRY_CAST(trim(ArrDelayMinutes) AS DOUBLE) AS delay
  FROM ontime_raw
), f AS (
  SELECT *, max(year * 12 + month) OVER (PARTITION BY flight_date, DOT_ID_Reporting_Airline, flight_number, OriginAirportID, DestAirportID) AS latest
  FROM r
  WHERE flight_date IS NOT NULL AND DOT_ID_Reporting_Airline IS NOT NULL AND flight_number IS NOT NULL
    AND OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL
)
SELECT flight_date, DOT_ID_Reporting_Airline, flight_number, OriginAirportID, DestAirportID,
  count(*) AS reports,
  count(DISTINCT to_json([FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest])) AS written_keys,
  max(CASE WHEN year * 12 + month = latest THEN year END) AS last_year,
  max(CASE WHEN year * 12 + month = latest THEN month END) AS last_month,
  bool_and(was_cancelled) FILTER (WHERE year * 12 + month = latest) AS is_cancelled,
  min(delay) FILTER (WHERE year * 12 + month = latest AND NOT was_cancelled) AS arr_delay_minutes
FROM f GROUP BY ALL
