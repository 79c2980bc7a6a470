WITH h AS (
  SELECT entity_id, CAST(monthly_charges AS VARCHAR) AS value, timestamp,
         row_number() OVER (PARTITION BY entity_id ORDER BY timestamp DESC, seq DESC, monthly_charges DESC NULLS LAST) AS rn
  FROM feature_history
  WHERE feature_name = 'monthly_charges' AND entity_id IS NOT NULL AND timestamp IS NOT NULL
    AND timestamp <= TIMESTAMP '2024-02-15 00:00:00')
SELECT entity_id, value, timestamp FROM h
WHERE rn = 1 AND entity_id IN (SELECT entity_id FROM feature_requests)
