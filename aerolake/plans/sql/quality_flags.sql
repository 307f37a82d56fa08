-- The seven 0/1 checks, their sums and the VALID/INVALID label per row.
WITH t AS (
  SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, source_file,
    CAST(CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END IS NULL AS INTEGER) AS FlightDate_null,
    CAST(Reporting_Airline IS NULL AS INTEGER) AS Reporting_Airline_null,
    CAST(Origin IS NULL AS INTEGER) AS Origin_null,
    CAST(Dest IS NULL AS INTEGER) AS Dest_null,
    CAST(CASE WHEN regexp_full_match(trim(DepDelay), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(DepDelay) AS DOUBLE) END IS NULL AS INTEGER) AS dep_delay_flag,
    CAST(coalesce(Origin = Dest, false) AS INTEGER) AS same_origin_destination,
    CAST(OriginState IS NOT NULL AND DestState IS NOT NULL AS INTEGER) AS is_domestic_flag
  FROM ontime_raw
), s AS (
  SELECT *, dep_delay_flag AS flightnull, Origin_null AS originnull, dep_delay_flag + Origin_null AS total_nulls,
    FlightDate_null + Reporting_Airline_null + Origin_null + Dest_null + dep_delay_flag + same_origin_destination + is_domestic_flag AS total_null_count
  FROM t
)
SELECT *, CASE WHEN total_null_count <= 2 THEN 'VALID' ELSE 'INVALID' END AS is_data_clean FROM s
