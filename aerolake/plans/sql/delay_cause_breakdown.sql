-- Arrival delay minutes per airline and month split by cause, with each cause's share.
WITH {flights}
, t AS (
  SELECT flight_year, flight_month, airline_code,
    CAST(round(CAST(CAST(sum(arr_min) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_minutes_delayed,
    CAST(round(CAST(CAST(sum(weather) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_weather_delayed_minutes,
    CAST(round(CAST(CAST(sum(carrier) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_carrier_delayed_minutes,
    CAST(round(CAST(CAST(sum(security) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_security_delayed_minutes,
    CAST(round(CAST(CAST(sum(late_aircraft) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS total_late_aircraft_delayed_minutes
  FROM flights
  WHERE NOT is_cancelled AND arr_min > 0
  GROUP BY flight_year, flight_month, airline_code
)
SELECT *,
  CAST(round(CAST(CAST(CAST(total_weather_delayed_minutes AS DOUBLE) / nullif(total_minutes_delayed, 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS weather_delay_percentage,
  CAST(round(CAST(CAST(CAST(total_carrier_delayed_minutes AS DOUBLE) / nullif(total_minutes_delayed, 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS carrier_delay_percentage,
  CAST(round(CAST(CAST(CAST(total_security_delayed_minutes AS DOUBLE) / nullif(total_minutes_delayed, 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS security_delay_percentage,
  CAST(round(CAST(CAST(CAST(total_late_aircraft_delayed_minutes AS DOUBLE) / nullif(total_minutes_delayed, 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS late_aircraft_delay_percentage
FROM t
