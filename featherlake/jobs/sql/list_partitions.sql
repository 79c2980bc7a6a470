SELECT feature_name, date, count(*) AS row_count FROM feature_history
WHERE feature_name IS NOT NULL GROUP BY feature_name, date
