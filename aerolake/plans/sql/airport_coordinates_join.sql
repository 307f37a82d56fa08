-- Origin and destination coordinates from one US airport per IATA code, matched exactly.
WITH a AS (
  SELECT iata, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY icao ASC NULLS LAST, lat, lon, name, city, state, code, elevation, tz) AS rn
    FROM airport_records WHERE country = 'US' AND iata IS NOT NULL AND length(iata) > 0
  ) WHERE rn = 1
)
SELECT f.Origin, f.Dest, o.lat AS origin_lat, o.lon AS origin_lon, d.lat AS dest_lat, d.lon AS dest_lon
FROM ontime_raw f LEFT JOIN a o ON f.Origin = o.iata LEFT JOIN a d ON f.Dest = d.iata
