SELECT entity_id, CAST(monthly_charges AS VARCHAR) AS value, timestamp, seq
FROM feature_history WHERE feature_name = 'monthly_charges' AND date = DATE '2024-02-01'
