SELECT seq, feature_name, CASE feature_name WHEN 'tenure_months' THEN CAST(tenure_months AS VARCHAR) WHEN 'customer_gender' THEN CAST(customer_gender AS VARCHAR) WHEN 'has_fiber_optic' THEN CAST(has_fiber_optic AS VARCHAR) WHEN 'uses_phone_service' THEN CAST(uses_phone_service AS VARCHAR) WHEN 'monthly_charges' THEN CAST(monthly_charges AS VARCHAR) WHEN 'total_charges' THEN CAST(total_charges AS VARCHAR) WHEN 'is_churned' THEN CAST(is_churned AS VARCHAR) WHEN 'numeric_age' THEN CAST(numeric_age AS VARCHAR) WHEN 'income_k' THEN CAST(income_k AS VARCHAR) WHEN 'is_premium' THEN CAST(is_premium AS VARCHAR) END AS value_text FROM feature_history WHERE NOT (CASE feature_name WHEN 'tenure_months' THEN tenure_months IS NULL WHEN 'customer_gender' THEN customer_gender IS NULL WHEN 'has_fiber_optic' THEN has_fiber_optic IS NULL WHEN 'uses_phone_service' THEN uses_phone_service IS NULL WHEN 'monthly_charges' THEN monthly_charges IS NULL WHEN 'total_charges' THEN total_charges IS NULL WHEN 'is_churned' THEN is_churned IS NULL WHEN 'numeric_age' THEN numeric_age IS NULL WHEN 'income_k' THEN income_k IS NULL WHEN 'is_premium' THEN is_premium IS NULL ELSE TRUE END)
