WITH s AS (
  SELECT feature_name, count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failures,
    max(materialized_at) AS last_run_at,
    arg_max(status, (materialized_at, status = 'failed')) AS last_status,
    count(*) FILTER (WHERE duration_seconds = 0) AS zero_duration_runs
  FROM materialization_log WHERE feature_name IS NOT NULL GROUP BY feature_name)
SELECT s.feature_name, s.runs, s.failures, s.last_run_at, s.last_status,
  s.feature_name IN (SELECT name FROM feature_catalog) AS registered, s.zero_duration_runs
FROM s
