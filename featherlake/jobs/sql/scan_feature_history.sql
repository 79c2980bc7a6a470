SELECT entity_id, CAST(monthly_charges AS VARCHAR) AS value, timestamp, date, seq
FROM feature_history WHERE feature_name = 'monthly_charges'
