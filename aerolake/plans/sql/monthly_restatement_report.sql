-- Average arrival delay per airline and month as first and as last reported.
WITH f AS (
  SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, year * 12 + month AS folder,
    TRY_CAST(FlightDate AS DATE) AS fdate,
    CASE WHEN coalesce(TRY_CAST(Cancelled AS DOUBLE), 0) <> 1 THEN TRY_CAST(ArrDelayMinutes AS DOUBLE) END AS delay
  FROM ontime_raw
  WHERE regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(FlightDate AS DATE) IS NOT NULL
    AND Reporting_Airline IS NOT NULL AND Flight_Number_Reporting_Airline IS NOT NULL
    AND Origin IS NOT NULL AND Dest IS NOT NULL
), reports AS (
  SELECT * EXCLUDE (delay), min(delay) AS delay FROM f GROUP BY ALL
), flights AS (
  SELECT fdate, Reporting_Airline, count(*) AS folders,
    list(delay ORDER BY folder)[1] AS first_delay, list(delay ORDER BY folder)[-1] AS last_delay
  FROM reports GROUP BY FlightDate, fdate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest
)
SELECT CAST(year(fdate) AS INTEGER) AS flight_year, CAST(month(fdate) AS INTEGER) AS flight_month,
  Reporting_Airline AS reporting_airline, count(*) AS flights, count(*) FILTER (folders > 1) AS flights_reported_again,
  count(*) FILTER (first_delay IS DISTINCT FROM last_delay) AS flights_changed,
  avg(first_delay) AS first_avg_arr_delay_minutes, avg(last_delay) AS last_avg_arr_delay_minutes
FROM flights GROUP BY ALL
