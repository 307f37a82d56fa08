-- Rows numbered within their five-part flight key in source-file order.
SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, source_file,
  CAST(row_number() OVER (PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest ORDER BY source_file) AS INTEGER) AS row_num
FROM ontime_raw
