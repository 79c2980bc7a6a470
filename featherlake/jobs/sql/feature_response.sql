WITH o_n AS (SELECT DISTINCT request_id, entity_id, name FROM feature_requests r, UNNEST(r.feature_names) AS u(name)
        WHERE r.source = 'online' AND name IS NOT NULL),
o_hits AS (
  SELECT n.request_id,
         map_from_entries(list(struct_pack(key := n.name, value := o.value))) AS features,
         map_from_entries(list(struct_pack(key := n.name, value := date_diff('microsecond', o.synced_at, TIMESTAMP '2024-04-01 00:00:00') / 1e6))) AS fresh
  FROM o_n n JOIN online_values o ON o.entity_id = n.entity_id AND o.feature_name = n.name
  GROUP BY n.request_id)
SELECT r.request_id, r.entity_id, r.source, coalesce(h.features, map_from_entries([]::STRUCT(key VARCHAR, value VARCHAR)[])) AS features,
       coalesce(h.fresh, map_from_entries([]::STRUCT(key VARCHAR, value DOUBLE)[])) AS freshness_seconds
FROM feature_requests r LEFT JOIN o_hits h USING (request_id) WHERE r.source = 'online'
