-- Full history from every feed batch: a code's version opens wherever its staged name differs from the
-- name it was last staged with, and ends where the next version opens.
WITH st AS (
  SELECT batch_date, airline_code, airline_name, airport_name, carrier_plane FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_date, airline_code ORDER BY airline_name ASC NULLS LAST, carrier_plane ASC NULLS LAST, airport_name ASC NULLS FIRST) AS rn
    FROM airline_feed
  ) WHERE rn = 1
), ch AS (
  SELECT *, lag(airline_name) OVER (PARTITION BY airline_code ORDER BY batch_date) AS prev_name,
    row_number() OVER (PARTITION BY airline_code ORDER BY batch_date) AS k
  FROM st
), v AS (SELECT * FROM ch WHERE k = 1 OR prev_name IS DISTINCT FROM airline_name)
SELECT airline_code, airline_name, airport_name, carrier_plane, airline_code IS NOT NULL AS is_carrier_flight,
  batch_date AS effective_start_date,
  lead(batch_date) OVER (PARTITION BY airline_code ORDER BY batch_date) AS effective_end_date,
  lead(batch_date) OVER (PARTITION BY airline_code ORDER BY batch_date) IS NULL AS is_current
FROM v
