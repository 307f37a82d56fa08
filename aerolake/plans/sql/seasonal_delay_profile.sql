-- Arrival delay and on-time share by season and weekend over the 2021-2022 calendar.
WITH {flights}
, cal AS (
  SELECT d::DATE AS full_date,
    CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4) THEN 'Spring'
         WHEN month(d) IN (5, 6, 7) THEN 'Summer' ELSE 'Monsoon' END AS season_weather,
    isodow(d) IN (6, 7) AS weekend_flag
  FROM range(DATE '2021-01-01', DATE '2023-01-01', INTERVAL 1 DAY) t(d)
)
SELECT season_weather, weekend_flag, count(*) AS flights,
  CAST(round(CAST(CAST(avg(CASE WHEN NOT is_cancelled THEN arr_min END) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS avg_arr_delay_minutes,
  CAST(round(CAST(CAST(CAST(sum(on_time_flight) AS DOUBLE) / nullif(count(*), 0) * 100.0 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS on_time_percentage
FROM flights JOIN cal ON flights.fdate = cal.full_date
GROUP BY season_weather, weekend_flag
