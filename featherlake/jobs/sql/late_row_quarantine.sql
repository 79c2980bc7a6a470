SELECT seq, feature_name, entity_id, timestamp, date,
  CASE WHEN entity_id IS NULL THEN 'null_entity' WHEN timestamp IS NULL THEN 'null_timestamp'
       WHEN CAST(timestamp AS DATE) < date THEN 'late' WHEN CAST(timestamp AS DATE) > date THEN 'early' END AS reason
FROM feature_history
