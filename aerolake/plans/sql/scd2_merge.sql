-- The earliest feed batch applied to the prior dimension: renamed current versions close, new names open.
WITH batch_day AS (SELECT min(batch_date) AS d FROM airline_feed),
st AS (
  SELECT airline_code, airline_name, airport_name, carrier_plane, airline_code IS NOT NULL AS is_carrier_flight FROM (
    SELECT *, row_number() OVER (PARTITION BY airline_code ORDER BY airline_name ASC NULLS LAST, carrier_plane ASC NULLS LAST, airport_name ASC NULLS FIRST) AS rn
    FROM airline_feed WHERE batch_date = (SELECT d FROM batch_day)
  ) WHERE rn = 1
),
upd AS (
  SELECT p.airline_code, p.airline_name, p.airport_name, p.carrier_plane, p.is_carrier_flight, p.effective_start_date,
    CASE WHEN p.is_current AND s.staged AND p.airline_name IS DISTINCT FROM s.airline_name THEN (SELECT d FROM batch_day) ELSE p.effective_end_date END AS effective_end_date,
    CASE WHEN p.is_current AND s.staged AND p.airline_name IS DISTINCT FROM s.airline_name THEN false ELSE p.is_current END AS is_current
  FROM airline_dim_prior p
  LEFT JOIN (SELECT airline_code, airline_name, true AS staged FROM st) s ON p.airline_code IS NOT DISTINCT FROM s.airline_code
),
opened AS (
  SELECT st.*, (SELECT d FROM batch_day) AS effective_start_date, CAST(NULL AS DATE) AS effective_end_date, true AS is_current
  FROM st
  WHERE NOT EXISTS (
    SELECT 1 FROM airline_dim_prior p
    WHERE p.is_current AND p.airline_code IS NOT DISTINCT FROM st.airline_code AND p.airline_name IS NOT DISTINCT FROM st.airline_name
  )
)
SELECT * FROM upd UNION ALL SELECT * FROM opened
