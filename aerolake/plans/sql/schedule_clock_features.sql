-- Scheduled times as clock text and minutes after midnight.
WITH t AS (
  SELECT CRSDepTime, CRSArrTime,
    CASE WHEN regexp_full_match(trim(CRSDepTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(CRSDepTime) AS DECIMAL(38, 9))) AS INTEGER) END AS dep,
    CASE WHEN regexp_full_match(trim(CRSArrTime), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(CRSArrTime) AS DECIMAL(38, 9))) AS INTEGER) END AS arr
  FROM ontime_raw
)
SELECT CRSDepTime, CRSArrTime,
  lpad(CAST(dep // 100 AS VARCHAR), 2, '0') || ':' || lpad(CAST(dep % 100 AS VARCHAR), 2, '0') AS crs_dep_time_std,
  lpad(CAST(arr // 100 AS VARCHAR), 2, '0') || ':' || lpad(CAST(arr % 100 AS VARCHAR), 2, '0') AS crs_arr_time_std,
  CAST(CASE WHEN dep = 2400 THEN 0 ELSE dep // 100 * 60 + dep % 100 END AS INTEGER) AS crs_dep_minutes_safe,
  CAST(CASE WHEN arr = 2400 THEN 0 ELSE arr // 100 * 60 + arr % 100 END AS INTEGER) AS crs_arr_minutes_safe,
  CAST(CASE WHEN dep = 2400 THEN 1440 ELSE dep // 100 * 60 + dep % 100 END AS INTEGER) AS crs_dep_minutes,
  CAST(CASE WHEN arr = 2400 THEN 1440 ELSE arr // 100 * 60 + arr % 100 END AS INTEGER) AS crs_arr_minutes
FROM t
