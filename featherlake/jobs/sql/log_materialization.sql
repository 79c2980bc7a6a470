SELECT feature_name, run_id, coalesce(status, 'success') AS status, materialized_at,
  (feature_name IS NOT NULL AND coalesce(status, 'success') IN ('success', 'failed')) AS accepted
FROM materialization_log
