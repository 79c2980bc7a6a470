SELECT CAST(retrieved_at AS DATE) AS day, source, feature_name, count(*) AS lookups,
  count(freshness_seconds) AS with_freshness, avg(freshness_seconds) AS mean_freshness,
  coalesce(feature_name IN (SELECT name FROM feature_catalog), FALSE) AS registered
FROM retrieval_log GROUP BY ALL
