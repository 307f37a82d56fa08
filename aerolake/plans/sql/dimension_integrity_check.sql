-- Codes with other than one current version, or two versions whose periods intersect.
WITH d AS (SELECT row_number() OVER () AS id, * FROM airline_dim_prior),
c AS (
  SELECT airline_code, count(*) FILTER (WHERE is_current) AS current_rows, count(*) AS versions FROM d GROUP BY airline_code
),
o AS (
  SELECT DISTINCT x.airline_code FROM d x JOIN d y
    ON x.airline_code IS NOT DISTINCT FROM y.airline_code AND x.id < y.id
  WHERE (x.effective_end_date IS NULL OR x.effective_end_date > x.effective_start_date)
    AND (y.effective_end_date IS NULL OR y.effective_end_date > y.effective_start_date)
    AND x.effective_start_date < coalesce(y.effective_end_date, DATE '9999-12-31')
    AND y.effective_start_date < coalesce(x.effective_end_date, DATE '9999-12-31')
)
SELECT c.airline_code, c.current_rows, c.versions,
  EXISTS (SELECT 1 FROM o WHERE o.airline_code IS NOT DISTINCT FROM c.airline_code) AS has_overlap
FROM c
WHERE c.current_rows <> 1 OR EXISTS (SELECT 1 FROM o WHERE o.airline_code IS NOT DISTINCT FROM c.airline_code)
