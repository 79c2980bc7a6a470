SELECT entity_id, feature_name, timestamp, seq FROM feature_history
WHERE entity_id IN (SELECT entity_id FROM feature_requests)
