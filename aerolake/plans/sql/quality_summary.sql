-- Rows per quality label: seven 0/1 checks summed, VALID at two or fewer.
WITH t AS (
  SELECT
    (CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END IS NULL)::INT
    + (Reporting_Airline IS NULL)::INT + (Origin IS NULL)::INT + (Dest IS NULL)::INT
    + (CASE WHEN regexp_full_match(trim(DepDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(DepDelay) AS DOUBLE) END IS NULL)::INT
    + coalesce(Origin = Dest, false)::INT
    + (OriginState IS NOT NULL AND DestState IS NOT NULL)::INT AS total_null_count
  FROM ontime_raw
)
SELECT CASE WHEN total_null_count <= 2 THEN 'VALID' ELSE 'INVALID' END AS is_data_clean, count(*) AS rows
FROM t GROUP BY 1
