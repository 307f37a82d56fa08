-- Gold 1 rows ranked within year and month by airline code, descending, NULL lowest.
WITH t AS (
  SELECT DISTINCT
    CAST(year(CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END) AS BIGINT) AS flight_year,
    CAST(month(CASE WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(FlightDate AS DATE) END) AS BIGINT) AS flight_month,
    upper(IATA_CODE_Reporting_Airline) AS airline_code, Reporting_Airline AS reporting_airline
  FROM ontime_raw
)
SELECT *, CAST(rank() OVER (PARTITION BY flight_year, flight_month ORDER BY airline_code DESC NULLS LAST) AS INTEGER) AS monthly_rank
FROM t
