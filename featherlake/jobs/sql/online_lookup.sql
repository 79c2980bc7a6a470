SELECT DISTINCT r.request_id, r.entity_id, n.feature_name, o.value
FROM feature_requests r, UNNEST(r.feature_names) AS n(feature_name)
JOIN online_values o ON o.entity_id = r.entity_id AND o.feature_name = n.feature_name
WHERE r.source = 'online'
