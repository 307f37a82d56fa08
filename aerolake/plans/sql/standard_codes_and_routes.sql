-- Upper-cased codes, untrimmed, and the directed route key.
SELECT upper(IATA_CODE_Reporting_Airline) AS airline_code, upper(Origin) AS origin_code, upper(Dest) AS destination_code,
  concat_ws('-', upper(Origin), upper(Dest)) AS route
FROM ontime_raw
