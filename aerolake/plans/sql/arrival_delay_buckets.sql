-- Arrival delay category, cancelled first; fractional minutes in a gap give NULL.
WITH t AS (
  SELECT Cancelled, ArrDelayMinutes,
    CASE WHEN regexp_full_match(trim(Cancelled), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trunc(TRY_CAST(trim(Cancelled) AS DECIMAL(38, 9))) AS INTEGER) END AS c,
    CASE WHEN regexp_full_match(trim(ArrDelayMinutes), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(ArrDelayMinutes) AS DOUBLE) END AS m
  FROM ontime_raw
)
SELECT Cancelled, ArrDelayMinutes,
  CASE WHEN c = 1 THEN 'Cancelled' WHEN m < 0 THEN 'Early' WHEN m BETWEEN 0 AND 14 THEN 'On Time'
       WHEN m BETWEEN 15 AND 44 THEN 'Minor Delay' WHEN m BETWEEN 45 AND 120 THEN 'Major Delay'
       WHEN m > 120 THEN 'Severe Delay' END AS arrival_delay_category_bucket
FROM t
