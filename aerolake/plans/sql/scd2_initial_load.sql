-- First load from the earliest feed batch: one current, open version per staged code.
WITH b AS (SELECT * FROM airline_feed WHERE batch_date = (SELECT min(batch_date) FROM airline_feed)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY airline_code ORDER BY airline_name ASC NULLS LAST, carrier_plane ASC NULLS LAST, airport_name ASC NULLS FIRST) AS rn
  FROM b
)
SELECT airline_code, airline_name, airport_name, carrier_plane, airline_code IS NOT NULL AS is_carrier_flight,
  batch_date AS effective_start_date, CAST(NULL AS DATE) AS effective_end_date, true AS is_current
FROM r WHERE rn = 1
