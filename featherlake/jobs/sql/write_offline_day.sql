SELECT entity_id, CAST(monthly_charges AS VARCHAR) AS value, timestamp, date
FROM feature_history WHERE feature_name = 'monthly_charges' AND date <> DATE '2024-02-01'
UNION ALL
SELECT entity_id, CAST(monthly_charges AS VARCHAR), timestamp, DATE '2024-02-01'
FROM feature_history WHERE feature_name = 'monthly_charges' AND CAST(timestamp AS DATE) = DATE '2024-02-01'
