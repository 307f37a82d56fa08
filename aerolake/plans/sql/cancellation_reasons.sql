-- Cancellation code decoded exactly.
SELECT CancellationCode,
  CASE CancellationCode WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather' WHEN 'C' THEN 'National_Security'
       WHEN 'D' THEN 'Security_Concern' END AS cancellation_reason
FROM ontime_raw
