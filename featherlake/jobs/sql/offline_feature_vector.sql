WITH r AS (SELECT request_id, entity_id, source, coalesce(as_of, TIMESTAMP '2024-04-01 00:00:00') AS cutoff, feature_names
      FROM feature_requests WHERE source IS DISTINCT FROM 'online'),
n AS (SELECT DISTINCT request_id, entity_id, cutoff, name FROM r, UNNEST(r.feature_names) AS u(name) WHERE name IS NOT NULL),
ranked AS (
  SELECT n.request_id, n.name, CASE h.feature_name WHEN 'tenure_months' THEN CAST(h.tenure_months AS VARCHAR) WHEN 'customer_gender' THEN CAST(h.customer_gender AS VARCHAR) WHEN 'has_fiber_optic' THEN CAST(h.has_fiber_optic AS VARCHAR) WHEN 'uses_phone_service' THEN CAST(h.uses_phone_service AS VARCHAR) WHEN 'monthly_charges' THEN CAST(h.monthly_charges AS VARCHAR) WHEN 'total_charges' THEN CAST(h.total_charges AS VARCHAR) WHEN 'is_churned' THEN CAST(h.is_churned AS VARCHAR) WHEN 'numeric_age' THEN CAST(h.numeric_age AS VARCHAR) WHEN 'income_k' THEN CAST(h.income_k AS VARCHAR) WHEN 'is_premium' THEN CAST(h.is_premium AS VARCHAR) END AS value,
         row_number() OVER (PARTITION BY n.request_id, n.name ORDER BY h.timestamp DESC, h.seq DESC, CASE WHEN h.feature_name = 'tenure_months' THEN h.tenure_months END DESC NULLS LAST, CASE WHEN h.feature_name = 'customer_gender' THEN h.customer_gender END DESC NULLS LAST, CASE WHEN h.feature_name = 'has_fiber_optic' THEN h.has_fiber_optic END DESC NULLS LAST, CASE WHEN h.feature_name = 'uses_phone_service' THEN h.uses_phone_service END DESC NULLS LAST, CASE WHEN h.feature_name = 'monthly_charges' THEN h.monthly_charges END DESC NULLS LAST, CASE WHEN h.feature_name = 'total_charges' THEN h.total_charges END DESC NULLS LAST, CASE WHEN h.feature_name = 'is_churned' THEN h.is_churned END DESC NULLS LAST, CASE WHEN h.feature_name = 'numeric_age' THEN h.numeric_age END DESC NULLS LAST, CASE WHEN h.feature_name = 'income_k' THEN h.income_k END DESC NULLS LAST, CASE WHEN h.feature_name = 'is_premium' THEN h.is_premium END DESC NULLS LAST) AS rn
  FROM n JOIN feature_history h ON h.entity_id = n.entity_id AND h.feature_name = n.name
   AND h.timestamp IS NOT NULL AND h.timestamp <= n.cutoff),
hits AS (SELECT request_id, map_from_entries(list(struct_pack(key := name, value := value))) AS features
         FROM ranked WHERE rn = 1 GROUP BY request_id)
SELECT r.request_id, r.entity_id, coalesce(hits.features, map_from_entries([]::STRUCT(key VARCHAR, value VARCHAR)[])) AS features
FROM r LEFT JOIN hits USING (request_id)
