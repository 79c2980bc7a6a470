WITH v AS (SELECT key, value FROM kv_pairs WHERE NOT suffix(key, ':timestamp') AND contains(key, ':')),
t AS (SELECT key, CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(value, 'T', ' ') AS TIMESTAMP) END AS synced_at FROM kv_pairs WHERE suffix(key, ':timestamp'))
SELECT regexp_extract(v.key, '^(.*):([^:]*)$', 1) AS entity_id, regexp_extract(v.key, '^(.*):([^:]*)$', 2) AS feature_name,
  v.value, t.synced_at
FROM v LEFT JOIN t ON t.key = v.key || ':timestamp'
