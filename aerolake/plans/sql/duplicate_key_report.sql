-- Flight keys held by two or more rows, with copies and distinct files.
SELECT FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest,
  count(*) AS copies, count(DISTINCT source_file) AS files
FROM ontime_raw
GROUP BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest
HAVING count(*) >= 2
