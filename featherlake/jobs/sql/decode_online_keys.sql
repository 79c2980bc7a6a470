SELECT key,
  CASE WHEN suffix(key, ':timestamp') AND contains(left(key, length(key) - 10), ':') THEN 'timestamp' ELSE 'value' END AS kind,
  regexp_extract(CASE WHEN suffix(key, ':timestamp') AND contains(left(key, length(key) - 10), ':') THEN left(key, length(key) - 10) ELSE key END, '^(.*):([^:]*)$', 1) AS entity_id,
  regexp_extract(CASE WHEN suffix(key, ':timestamp') AND contains(left(key, length(key) - 10), ':') THEN left(key, length(key) - 10) ELSE key END, '^(.*):([^:]*)$', 2) AS feature_name,
  value
FROM kv_pairs WHERE contains(key, ':')
