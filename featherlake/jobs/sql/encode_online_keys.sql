SELECT entity_id || ':' || feature_name AS key, value FROM online_values
UNION ALL
SELECT entity_id || ':' || feature_name || ':timestamp', strftime(synced_at, '%Y-%m-%dT%H:%M:%S.%f') FROM online_values
