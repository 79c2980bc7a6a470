WITH c AS (SELECT * FROM churn_extracts WHERE customerID IS NOT NULL)
SELECT customerID AS entity_id, 'tenure_months' AS feature_name, tenure AS tenure_months, CAST(NULL AS INTEGER) AS has_fiber_optic, CAST(NULL AS DOUBLE) AS monthly_charges, CAST(extract_date AS TIMESTAMP) + INTERVAL '23:59:59' AS timestamp, extract_date AS date FROM c
UNION ALL SELECT customerID, 'has_fiber_optic', NULL, CASE WHEN InternetService = 'Fiber optic' THEN 1 ELSE 0 END, NULL, CAST(extract_date AS TIMESTAMP) + INTERVAL '23:59:59', extract_date FROM c
UNION ALL SELECT customerID, 'monthly_charges', NULL, NULL, MonthlyCharges, CAST(extract_date AS TIMESTAMP) + INTERVAL '23:59:59', extract_date FROM c
