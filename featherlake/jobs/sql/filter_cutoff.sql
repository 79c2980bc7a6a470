SELECT entity_id, feature_name, timestamp, date, seq FROM feature_history
WHERE timestamp <= TIMESTAMP '2024-02-15 00:00:00'
