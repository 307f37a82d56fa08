-- Each code's current version with the latest start, then the smallest name.
SELECT airline_code, airline_name, effective_start_date FROM (
  SELECT *, row_number() OVER (PARTITION BY airline_code ORDER BY effective_start_date DESC, airline_name ASC NULLS LAST) AS rn
  FROM airline_dim_prior WHERE is_current
) WHERE rn = 1
