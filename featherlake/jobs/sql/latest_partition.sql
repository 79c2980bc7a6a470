SELECT feature_name, max(date) AS last_date FROM feature_history
WHERE feature_name IS NOT NULL GROUP BY feature_name
