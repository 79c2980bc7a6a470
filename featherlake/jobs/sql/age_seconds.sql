SELECT entity_id, feature_name,
  date_diff('microsecond', synced_at, TIMESTAMP '2024-04-01 00:00:00') / 1e6 AS age_seconds
FROM online_values
