SELECT o.entity_id, o.feature_name, o.synced_at, c.ttl_days,
  date_diff('microsecond', o.synced_at, TIMESTAMP '2024-04-01 00:00:00') / 1e6 / 86400.0 AS age_days
FROM online_values o JOIN feature_catalog c ON c.name = o.feature_name
WHERE c.ttl_days IS NOT NULL AND o.synced_at < TIMESTAMP '2024-04-01 00:00:00' - c.ttl_days * INTERVAL 1 DAY
