WITH named AS (
  SELECT CASE WHEN feature_name LIKE '[%]' THEN unnest(regexp_extract_all(feature_name, '''([^'']*)''', 1)) ELSE feature_name END AS feature_name,
         materialized_at, status FROM (SELECT * FROM materialization_log WHERE feature_name LIKE '[%]')
  UNION ALL SELECT feature_name, materialized_at, status FROM materialization_log WHERE feature_name NOT LIKE '[%]'),
runs AS (SELECT feature_name, materialized_at AS t, bool_and(status = 'failed') AS failed FROM named GROUP BY ALL),
ended AS (SELECT f.feature_name, f.t, (SELECT min(s.t) FROM runs s WHERE s.feature_name = f.feature_name AND NOT s.failed AND s.t > f.t) AS recovered_at
          FROM runs f WHERE f.failed),
outages AS (SELECT feature_name, min(t) AS started_at, recovered_at, count(*) AS failed_runs FROM ended GROUP BY feature_name, recovered_at)
SELECT o.*, count(l.retrieved_at) AS lookups, count(DISTINCT l.entity_id) AS entities
FROM outages o LEFT JOIN retrieval_log l ON l.feature_name = o.feature_name AND l.retrieved_at >= started_at
  AND (recovered_at IS NULL OR l.retrieved_at < recovered_at)
GROUP BY ALL
