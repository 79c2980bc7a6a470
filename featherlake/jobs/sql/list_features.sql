SELECT DISTINCT feature_name FROM feature_history WHERE feature_name IS NOT NULL
