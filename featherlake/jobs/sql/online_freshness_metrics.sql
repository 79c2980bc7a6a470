WITH t AS (
  SELECT left(key, length(key) - 10) AS rest, CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(value, 'T', ' ') AS TIMESTAMP) END AS written_at FROM kv_pairs
  WHERE suffix(key, ':timestamp') AND contains(left(key, length(key) - 10), ':'))
SELECT regexp_extract(rest, '^(.*):([^:]*)$', 1) AS entity_id, regexp_extract(rest, '^(.*):([^:]*)$', 2) AS feature_name,
  written_at, date_diff('microsecond', written_at, TIMESTAMP '2024-04-01 00:00:00') / 1e6 AS freshness_seconds
FROM t WHERE written_at IS NOT NULL
