WITH ranked AS (
  SELECT entity_id, feature_name, timestamp, CASE feature_name WHEN 'tenure_months' THEN CAST(tenure_months AS VARCHAR) WHEN 'customer_gender' THEN CAST(customer_gender AS VARCHAR) WHEN 'has_fiber_optic' THEN CAST(has_fiber_optic AS VARCHAR) WHEN 'uses_phone_service' THEN CAST(uses_phone_service AS VARCHAR) WHEN 'monthly_charges' THEN CAST(monthly_charges AS VARCHAR) WHEN 'total_charges' THEN CAST(total_charges AS VARCHAR) WHEN 'is_churned' THEN CAST(is_churned AS VARCHAR) WHEN 'numeric_age' THEN CAST(numeric_age AS VARCHAR) WHEN 'income_k' THEN CAST(income_k AS VARCHAR) WHEN 'is_premium' THEN CAST(is_premium AS VARCHAR) END AS value,
         row_number() OVER (PARTITION BY entity_id, feature_name, timestamp ORDER BY seq DESC, CASE WHEN feature_name = 'tenure_months' THEN tenure_months END DESC NULLS LAST, CASE WHEN feature_name = 'customer_gender' THEN customer_gender END DESC NULLS LAST, CASE WHEN feature_name = 'has_fiber_optic' THEN has_fiber_optic END DESC NULLS LAST, CASE WHEN feature_name = 'uses_phone_service' THEN uses_phone_service END DESC NULLS LAST, CASE WHEN feature_name = 'monthly_charges' THEN monthly_charges END DESC NULLS LAST, CASE WHEN feature_name = 'total_charges' THEN total_charges END DESC NULLS LAST, CASE WHEN feature_name = 'is_churned' THEN is_churned END DESC NULLS LAST, CASE WHEN feature_name = 'numeric_age' THEN numeric_age END DESC NULLS LAST, CASE WHEN feature_name = 'income_k' THEN income_k END DESC NULLS LAST, CASE WHEN feature_name = 'is_premium' THEN is_premium END DESC NULLS LAST) AS rn
  FROM feature_history WHERE entity_id IS NOT NULL AND timestamp IS NOT NULL AND feature_name IS NOT NULL),
changes AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND value IS NOT DISTINCT FROM lag(value) OVER w THEN 0 ELSE 1 END AS changed
  FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY entity_id, feature_name ORDER BY timestamp)),
runs AS (SELECT *, sum(changed) OVER (PARTITION BY entity_id, feature_name ORDER BY timestamp) AS run FROM changes),
merged AS (SELECT entity_id, feature_name, run, min(timestamp) AS valid_from, min(value) AS value, count(*) AS updates
           FROM runs GROUP BY ALL)
SELECT entity_id, feature_name, valid_from,
       lead(valid_from) OVER (PARTITION BY entity_id, feature_name ORDER BY valid_from) AS valid_to, value, updates
FROM merged
