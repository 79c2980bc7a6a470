SELECT date_trunc('hour', retrieved_at) AS window_start,
  date_trunc('hour', retrieved_at) + INTERVAL 1 HOUR AS window_end, source, feature_name,
  count(*) AS lookups, count(*) FILTER (WHERE source = 'online' AND freshness_seconds IS NULL) AS online_misses
FROM retrieval_log GROUP BY ALL
