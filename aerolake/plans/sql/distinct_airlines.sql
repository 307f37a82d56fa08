-- Distinct upper-cased, untrimmed carrier codes.
SELECT DISTINCT upper(IATA_CODE_Reporting_Airline) AS airline_code FROM ontime_raw
