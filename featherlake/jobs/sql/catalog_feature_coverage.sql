WITH h AS (SELECT feature_name, count(*) AS history_rows, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT entity_id) FILTER (WHERE NOT (CASE feature_name WHEN 'tenure_months' THEN tenure_months IS NULL WHEN 'customer_gender' THEN customer_gender IS NULL WHEN 'has_fiber_optic' THEN has_fiber_optic IS NULL WHEN 'uses_phone_service' THEN uses_phone_service IS NULL WHEN 'monthly_charges' THEN monthly_charges IS NULL WHEN 'total_charges' THEN total_charges IS NULL WHEN 'is_churned' THEN is_churned IS NULL WHEN 'numeric_age' THEN numeric_age IS NULL WHEN 'income_k' THEN income_k IS NULL WHEN 'is_premium' THEN is_premium IS NULL ELSE TRUE END)) AS entities
  FROM feature_history GROUP BY feature_name)
SELECT c.name, coalesce(h.history_rows, 0) AS history_rows, h.first_date, h.last_date, coalesce(h.entities, 0) AS entities,
  coalesce(h.history_rows, 0) > 0 AS materialized
FROM feature_catalog c LEFT JOIN h ON h.feature_name = c.name
