-- Distinct upper-cased carrier codes with decoded names, starting today.
WITH c AS (SELECT DISTINCT upper(IATA_CODE_Reporting_Airline) AS airline_code FROM ontime_raw)
SELECT airline_code,
  CASE airline_code
    WHEN '9E' THEN 'Endeavor Air' WHEN 'AA' THEN 'American Airlines' WHEN 'AS' THEN 'Alaska Airlines'
    WHEN 'B6' THEN 'JetBlue Airways' WHEN 'DL' THEN 'Delta Air Lines' WHEN 'F9' THEN 'Frontier Airlines'
    WHEN 'G4' THEN 'Allegiant Air' WHEN 'HA' THEN 'Hawaiian Airlines' WHEN 'MQ' THEN 'Envoy Air'
    WHEN 'NK' THEN 'Spirit Airlines' WHEN 'OH' THEN 'PSA Airlines' WHEN 'OO' THEN 'SkyWest Airlines'
    WHEN 'QX' THEN 'Horizon Air' WHEN 'UA' THEN 'United Airlines' WHEN 'WN' THEN 'Southwest Airlines'
    WHEN 'YV' THEN 'Mesa Airlines' WHEN 'YX' THEN 'Republic Airways' ELSE 'Unknown Airline' END AS airline_name,
  CAST(NULL AS VARCHAR) AS airport_name, CAST(NULL AS VARCHAR) AS carrier_plane,
  airline_code IS NOT NULL AS is_carrier_flight, current_date AS effective_start_date
FROM c
