-- Spherical distance in km between each flight's origin and destination airports (cosine clamped to [-1, 1]).
WITH a AS (
  SELECT iata, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY iata ORDER BY icao ASC NULLS LAST, lat, lon, name, city, state, code, elevation, tz) AS rn
    FROM airport_records WHERE country = 'US' AND iata IS NOT NULL AND length(iata) > 0
  ) WHERE rn = 1
), j AS (
  SELECT f.Origin, f.Dest, o.lat AS lat1, o.lon AS lon1, d.lat AS lat2, d.lon AS lon2
  FROM ontime_raw f LEFT JOIN a o ON f.Origin = o.iata LEFT JOIN a d ON f.Dest = d.iata
), x AS (
  SELECT *, sin(lat1 * 0.017453292519943295) * sin(lat2 * 0.017453292519943295)
    + cos(lat1 * 0.017453292519943295) * cos(lat2 * 0.017453292519943295)
      * cos(lon2 * 0.017453292519943295 - lon1 * 0.017453292519943295) AS c
  FROM j
)
SELECT Origin, Dest,
  CASE WHEN lat1 IS NULL OR lon1 IS NULL OR lat2 IS NULL OR lon2 IS NULL THEN NULL
       ELSE round(acos(CASE WHEN c > 1 THEN 1.0 WHEN c < -1 THEN -1.0 ELSE c END) * 6371.0, 5) END AS haversine_distance_km
FROM x
