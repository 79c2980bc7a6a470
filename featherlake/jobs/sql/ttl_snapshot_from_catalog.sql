WITH h AS (
  SELECT entity_id, feature_name, CASE feature_name WHEN 'tenure_months' THEN CAST(tenure_months AS VARCHAR) WHEN 'customer_gender' THEN CAST(customer_gender AS VARCHAR) WHEN 'has_fiber_optic' THEN CAST(has_fiber_optic AS VARCHAR) WHEN 'uses_phone_service' THEN CAST(uses_phone_service AS VARCHAR) WHEN 'monthly_charges' THEN CAST(monthly_charges AS VARCHAR) WHEN 'total_charges' THEN CAST(total_charges AS VARCHAR) WHEN 'is_churned' THEN CAST(is_churned AS VARCHAR) WHEN 'numeric_age' THEN CAST(numeric_age AS VARCHAR) WHEN 'income_k' THEN CAST(income_k AS VARCHAR) WHEN 'is_premium' THEN CAST(is_premium AS VARCHAR) END AS value, timestamp,
         row_number() OVER (PARTITION BY entity_id, feature_name ORDER BY timestamp DESC, seq DESC, CASE WHEN feature_name = 'tenure_months' THEN tenure_months END DESC NULLS LAST, CASE WHEN feature_name = 'customer_gender' THEN customer_gender END DESC NULLS LAST, CASE WHEN feature_name = 'has_fiber_optic' THEN has_fiber_optic END DESC NULLS LAST, CASE WHEN feature_name = 'uses_phone_service' THEN uses_phone_service END DESC NULLS LAST, CASE WHEN feature_name = 'monthly_charges' THEN monthly_charges END DESC NULLS LAST, CASE WHEN feature_name = 'total_charges' THEN total_charges END DESC NULLS LAST, CASE WHEN feature_name = 'is_churned' THEN is_churned END DESC NULLS LAST, CASE WHEN feature_name = 'numeric_age' THEN numeric_age END DESC NULLS LAST, CASE WHEN feature_name = 'income_k' THEN income_k END DESC NULLS LAST, CASE WHEN feature_name = 'is_premium' THEN is_premium END DESC NULLS LAST) AS rn
  FROM feature_history
  WHERE entity_id IS NOT NULL AND timestamp IS NOT NULL
    AND feature_name IN (SELECT name FROM feature_catalog)
    AND timestamp <= TIMESTAMP '2024-03-01 00:00:00')
SELECT h.entity_id, h.feature_name,
  CASE WHEN c.ttl_days IS NOT NULL AND h.timestamp < TIMESTAMP '2024-03-01 00:00:00' - c.ttl_days * INTERVAL 1 DAY THEN NULL ELSE h.value END AS value,
  h.timestamp,
  (c.ttl_days IS NOT NULL AND h.timestamp < TIMESTAMP '2024-03-01 00:00:00' - c.ttl_days * INTERVAL 1 DAY) AS expired
FROM h JOIN feature_catalog c ON c.name = h.feature_name WHERE h.rn = 1
