-- Weather delay minutes per origin airport and season, with each season's share of the airport's minutes.
WITH {flights}
, s AS (
  SELECT origin_code,
    CASE WHEN flight_month IN (12, 1, 2) THEN 'Winter' WHEN flight_month IN (3, 4) THEN 'Spring'
         WHEN flight_month IN (5, 6, 7) THEN 'Summer' ELSE 'Monsoon' END AS season_weather,
    count(*) AS flights,
    coalesce(sum(weather) FILTER (NOT is_cancelled AND arr_min > 0), 0) AS weather_delay_minutes
  FROM flights WHERE fdate IS NOT NULL
  GROUP BY ALL
)
SELECT *, weather_delay_minutes / flights AS weather_minutes_per_flight,
  weather_delay_minutes / nullif(sum(weather_delay_minutes) OVER (PARTITION BY origin_code), 0) * 100 AS season_share_percentage
FROM s
