-- Arrival delay and delayed share by carrier and scheduled departure hour (2400 is hour 0).
WITH t AS (
  SELECT upper(IATA_CODE_Reporting_Airline) AS airline_code,
    CASE WHEN regexp_full_match(trim(CRSDepTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(CRSDepTime) AS DECIMAL(38, 9))) AS INTEGER) END AS dep,
    coalesce(CASE WHEN regexp_full_match(trim(Cancelled), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Cancelled) AS DECIMAL(38, 9))) AS INTEGER) END = 1, false) AS is_cancelled,
    coalesce(CASE WHEN regexp_full_match(trim(ArrivalDelayGroups), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(ArrivalDelayGroups) AS DECIMAL(38, 9))) AS INTEGER) END > 0, false) AS is_arrival_delayed,
    CASE WHEN regexp_full_match(trim(ArrDelayMinutes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(ArrDelayMinutes) AS DOUBLE) END AS arr_min
  FROM ontime_raw
), h AS (
  SELECT *, CAST(floor(CASE WHEN dep = 2400 THEN 0 ELSE dep // 100 * 60 + dep % 100 END / 60) AS INTEGER) AS dep_hour FROM t
)
SELECT airline_code, dep_hour, count(*) AS flights,
  CAST(round(CAST(CAST(avg(CASE WHEN NOT is_cancelled THEN arr_min END) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_arr_delay_minutes,
  CAST(round(CAST(CAST(CAST(count(*) FILTER (WHERE is_arrival_delayed) AS DOUBLE) / nullif(count(*), 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS arrival_delayed_percentage
FROM h GROUP BY airline_code, dep_hour
