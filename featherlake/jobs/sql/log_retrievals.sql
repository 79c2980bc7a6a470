SELECT r.request_id, r.source, r.entity_id, n.feature_name, TIMESTAMP '2024-04-01 00:00:00' AS retrieved_at,
  CASE WHEN r.source = 'online' THEN date_diff('microsecond', o.synced_at, TIMESTAMP '2024-04-01 00:00:00') / 1e6 END AS freshness_seconds
FROM feature_requests r, UNNEST(r.feature_names) AS n(feature_name)
LEFT JOIN online_values o ON o.entity_id = r.entity_id AND o.feature_name = n.feature_name
