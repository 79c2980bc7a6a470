WITH b AS (
  SELECT entity_id, feature_name, CASE feature_name WHEN 'tenure_months' THEN CAST(tenure_months AS VARCHAR) WHEN 'customer_gender' THEN CAST(customer_gender AS VARCHAR) WHEN 'has_fiber_optic' THEN CAST(has_fiber_optic AS VARCHAR) WHEN 'uses_phone_service' THEN CAST(uses_phone_service AS VARCHAR) WHEN 'monthly_charges' THEN CAST(monthly_charges AS VARCHAR) WHEN 'total_charges' THEN CAST(total_charges AS VARCHAR) WHEN 'is_churned' THEN CAST(is_churned AS VARCHAR) WHEN 'numeric_age' THEN CAST(numeric_age AS VARCHAR) WHEN 'income_k' THEN CAST(income_k AS VARCHAR) WHEN 'is_premium' THEN CAST(is_premium AS VARCHAR) END AS value,
         row_number() OVER (PARTITION BY entity_id, feature_name ORDER BY timestamp DESC NULLS LAST, seq DESC, CASE WHEN feature_name = 'tenure_months' THEN tenure_months END DESC NULLS LAST, CASE WHEN feature_name = 'customer_gender' THEN customer_gender END DESC NULLS LAST, CASE WHEN feature_name = 'has_fiber_optic' THEN has_fiber_optic END DESC NULLS LAST, CASE WHEN feature_name = 'uses_phone_service' THEN uses_phone_service END DESC NULLS LAST, CASE WHEN feature_name = 'monthly_charges' THEN monthly_charges END DESC NULLS LAST, CASE WHEN feature_name = 'total_charges' THEN total_charges END DESC NULLS LAST, CASE WHEN feature_name = 'is_churned' THEN is_churned END DESC NULLS LAST, CASE WHEN feature_name = 'numeric_age' THEN numeric_age END DESC NULLS LAST, CASE WHEN feature_name = 'income_k' THEN income_k END DESC NULLS LAST, CASE WHEN feature_name = 'is_premium' THEN is_premium END DESC NULLS LAST) AS rn
  FROM feature_history
  WHERE entity_id IS NOT NULL AND feature_name IS NOT NULL AND NOT (CASE feature_name WHEN 'tenure_months' THEN tenure_months IS NULL WHEN 'customer_gender' THEN customer_gender IS NULL WHEN 'has_fiber_optic' THEN has_fiber_optic IS NULL WHEN 'uses_phone_service' THEN uses_phone_service IS NULL WHEN 'monthly_charges' THEN monthly_charges IS NULL WHEN 'total_charges' THEN total_charges IS NULL WHEN 'is_churned' THEN is_churned IS NULL WHEN 'numeric_age' THEN numeric_age IS NULL WHEN 'income_k' THEN income_k IS NULL WHEN 'is_premium' THEN is_premium IS NULL ELSE TRUE END))
SELECT o.entity_id, o.feature_name, o.value AS online_value, b.value AS offline_value,
  CASE WHEN b.value IS NULL THEN 'offline_missing'
       WHEN o.value = b.value THEN 'match'
       WHEN o.feature_name <> 'customer_gender' AND TRY_CAST(o.value AS DOUBLE) = TRY_CAST(b.value AS DOUBLE) THEN 'match'
       ELSE 'mismatch' END AS status
FROM online_values o LEFT JOIN b ON b.entity_id = o.entity_id AND b.feature_name = o.feature_name AND b.rn = 1
