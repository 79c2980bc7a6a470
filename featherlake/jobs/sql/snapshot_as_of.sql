WITH h AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id, feature_name ORDER BY timestamp DESC, seq DESC, CASE WHEN feature_name = 'tenure_months' THEN tenure_months END DESC NULLS LAST, CASE WHEN feature_name = 'customer_gender' THEN customer_gender END DESC NULLS LAST, CASE WHEN feature_name = 'has_fiber_optic' THEN has_fiber_optic END DESC NULLS LAST, CASE WHEN feature_name = 'uses_phone_service' THEN uses_phone_service END DESC NULLS LAST, CASE WHEN feature_name = 'monthly_charges' THEN monthly_charges END DESC NULLS LAST, CASE WHEN feature_name = 'total_charges' THEN total_charges END DESC NULLS LAST, CASE WHEN feature_name = 'is_churned' THEN is_churned END DESC NULLS LAST, CASE WHEN feature_name = 'numeric_age' THEN numeric_age END DESC NULLS LAST, CASE WHEN feature_name = 'income_k' THEN income_k END DESC NULLS LAST, CASE WHEN feature_name = 'is_premium' THEN is_premium END DESC NULLS LAST) AS rn
  FROM feature_history
  WHERE entity_id IS NOT NULL AND timestamp IS NOT NULL AND timestamp <= TIMESTAMP '2024-02-15 00:00:00'
    AND feature_name IN ('tenure_months', 'has_fiber_optic', 'monthly_charges', 'is_churned'))
SELECT entity_id,
  max(tenure_months) FILTER (WHERE feature_name = 'tenure_months') AS tenure_months,
  max(has_fiber_optic) FILTER (WHERE feature_name = 'has_fiber_optic') AS has_fiber_optic,
  max(monthly_charges) FILTER (WHERE feature_name = 'monthly_charges') AS monthly_charges,
  max(is_churned) FILTER (WHERE feature_name = 'is_churned') AS is_churned
FROM h WHERE rn = 1 GROUP BY entity_id
