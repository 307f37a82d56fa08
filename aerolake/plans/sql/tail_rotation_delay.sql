-- Delay carried between consecutive same-day legs of one aircraft, per carrier and month.
WITH latest AS (
  SELECT * FROM ontime_raw
  QUALIFY row_number() OVER (
    PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest
    ORDER BY source_file DESC NULLS LAST, CRSDepTime DESC NULLS LAST, Tail_Number DESC NULLS LAST,
      IATA_CODE_Reporting_Airline DESC NULLS LAST, Cancelled DESC NULLS LAST, ArrDelayMinutes DESC NULLS LAST,
      DepDelayMinutes DESC NULLS LAST) = 1
), t AS (
  SELECT source_file, Tail_Number, FlightDate AS raw_date, Flight_Number_Reporting_Airline, Origin, Dest,
    CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END AS fdate,
    upper(IATA_CODE_Reporting_Airline) AS airline_code,
    coalesce(CASE WHEN regexp_full_match(trim(Cancelled), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Cancelled) AS DECIMAL(38, 9))) AS INTEGER) END = 1, false) AS is_cancelled,
    CASE WHEN regexp_full_match(trim(ArrDelayMinutes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(ArrDelayMinutes) AS DOUBLE) END AS arr_min,
    CASE WHEN regexp_full_match(trim(DepDelayMinutes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(DepDelayMinutes) AS DOUBLE) END AS dep_min,
    CASE WHEN regexp_full_match(trim(CRSDepTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(CRSDepTime) AS DECIMAL(38, 9))) AS INTEGER) END AS dep
  FROM latest
), m AS (
  SELECT *, CASE WHEN dep = 2400 THEN 0 ELSE dep // 100 * 60 + dep % 100 END AS dep_minutes FROM t
), w AS (
  SELECT *,
    coalesce(lag(arr_min >= 15) OVER o, false) AS prev_late,
    Tail_Number IS NOT NULL AND fdate IS NOT NULL AND NOT is_cancelled AND lag(1) OVER o IS NOT NULL AS linked
  FROM m
  WINDOW o AS (PARTITION BY Tail_Number, fdate, is_cancelled ORDER BY dep_minutes ASC NULLS LAST,
    Flight_Number_Reporting_Airline ASC NULLS LAST, Origin ASC NULLS LAST, Dest ASC NULLS LAST, source_file,
    airline_code ASC NULLS LAST, arr_min ASC NULLS LAST, dep_min ASC NULLS LAST)
)
SELECT CAST(year(fdate) AS BIGINT) AS flight_year, CAST(month(fdate) AS BIGINT) AS flight_month, airline_code,
  count(*) AS legs,
  count(*) FILTER (WHERE linked) AS linked_legs,
  count(*) FILTER (WHERE linked AND prev_late) AS after_late_legs,
  CAST(round(CAST(CAST(avg(CASE WHEN linked AND prev_late AND NOT is_cancelled THEN dep_min END) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_dep_delay_after_late,
  CAST(round(CAST(CAST(avg(CASE WHEN linked AND NOT prev_late AND NOT is_cancelled THEN dep_min END) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_dep_delay_after_on_time,
  CAST(round(CAST(CAST(CAST(count(*) FILTER (WHERE linked AND prev_late) AS DOUBLE) / nullif(count(*) FILTER (WHERE linked), 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS after_late_percentage
FROM w
GROUP BY 1, 2, 3
