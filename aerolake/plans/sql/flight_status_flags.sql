-- Cancelled, diverted and delayed booleans of the typed fields; NULL gives false.
WITH t AS (
  SELECT Cancelled, Diverted, DepDel15, ArrivalDelayGroups,
    CASE WHEN regexp_full_match(trim(Cancelled), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Cancelled) AS DECIMAL(38, 9))) AS INTEGER) END AS c,
    CASE WHEN regexp_full_match(trim(Diverted), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Diverted) AS DECIMAL(38, 9))) AS INTEGER) END AS v,
    CASE WHEN regexp_full_match(trim(DepDel15), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(DepDel15) AS DECIMAL(38, 9))) AS INTEGER) END AS d15,
    CASE WHEN regexp_full_match(trim(ArrivalDelayGroups), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(ArrivalDelayGroups) AS DECIMAL(38, 9))) AS INTEGER) END AS g
  FROM ontime_raw
)
SELECT Cancelled, Diverted, DepDel15, ArrivalDelayGroups,
  coalesce(c = 1, false) AS is_cancelled, coalesce(v = 1, false) AS is_diverted,
  coalesce(d15 = 1, false) AS is_departure_delayed, coalesce(g > 0, false) AS is_arrival_delayed
FROM t
