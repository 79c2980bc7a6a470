SELECT entity_id, feature_name, timestamp, date, seq FROM (SELECT DISTINCT * FROM feature_history)
