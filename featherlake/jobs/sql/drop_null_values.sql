SELECT entity_id, feature_name, timestamp, seq FROM feature_history
WHERE NOT (CASE feature_name WHEN 'tenure_months' THEN tenure_months IS NULL WHEN 'customer_gender' THEN customer_gender IS NULL WHEN 'has_fiber_optic' THEN has_fiber_optic IS NULL WHEN 'uses_phone_service' THEN uses_phone_service IS NULL WHEN 'monthly_charges' THEN monthly_charges IS NULL WHEN 'total_charges' THEN total_charges IS NULL WHEN 'is_churned' THEN is_churned IS NULL WHEN 'numeric_age' THEN numeric_age IS NULL WHEN 'income_k' THEN income_k IS NULL WHEN 'is_premium' THEN is_premium IS NULL ELSE TRUE END)
