WITH c AS (SELECT * FROM churn_extracts WHERE customerID IS NOT NULL AND extract_date = DATE '2024-02-01'),
p AS (SELECT * FROM profile_extracts WHERE account_id IS NOT NULL AND CAST(updated_at AS DATE) = DATE '2024-02-01'),
v AS (
SELECT 'tenure_months' AS feature_name, customerID AS entity_id, CAST(tenure AS VARCHAR) AS value FROM c WHERE 'tenure_months' IN (SELECT name FROM feature_catalog)
UNION ALL SELECT 'customer_gender' AS feature_name, customerID AS entity_id, gender AS value FROM c WHERE 'customer_gender' IN (SELECT name FROM feature_catalog)
UNION ALL SELECT 'has_fiber_optic' AS feature_name, customerID AS entity_id, CAST(CASE WHEN InternetService = 'Fiber optic' THEN 1 ELSE 0 END AS VARCHAR) AS value FROM c WHERE 'has_fiber_optic' IN (SELECT name FROM feature_catalog)
UNION ALL SELECT 'uses_phone_service' AS feature_name, customerID AS entity_id, CAST(CASE WHEN PhoneService = 'Yes' THEN 1 ELSE 0 END AS VARCHAR) AS value FROM c WHERE 'uses_phone_service' IN (SELECT name FROM feature_catalog)
UNION ALL SELECT 'monthly_charges' AS feature_name, customerID AS entity_id, CAST(MonthlyCharges AS VARCHAR) AS value FROM c WHERE 'monthly_charges' IN (SELECT name FROM feature_catalog)
UNION ALL SELECT 'total_charges' AS feature_name, customerID AS entity_id, TotalCharges AS value FROM c WHERE 'total_charges' IN (SELECT name FROM feature_catalog)
UNION ALL SELECT 'is_churned' AS feature_name, customerID AS entity_id, CAST(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS VARCHAR) AS value FROM c WHERE 'is_churned' IN (SELECT name FROM feature_catalog)
UNION ALL SELECT 'senior_citizen' AS feature_name, customerID AS entity_id, CAST(SeniorCitizen AS VARCHAR) AS value FROM c WHERE 'senior_citizen' IN (SELECT name FROM feature_catalog)
UNION ALL SELECT 'contract_type' AS feature_name, customerID AS entity_id, Contract AS value FROM c WHERE 'contract_type' IN (SELECT name FROM feature_catalog)
UNION ALL SELECT 'numeric_age', account_id, CAST(CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(regexp_extract(trim(age, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS VARCHAR) FROM p WHERE 'numeric_age' IN (SELECT name FROM feature_catalog)
UNION ALL SELECT 'income_k', account_id, CAST(CAST(income / 1000 AS FLOAT) AS VARCHAR) FROM p WHERE 'income_k' IN (SELECT name FROM feature_catalog)
UNION ALL SELECT 'is_premium', account_id, CAST(CASE WHEN plan_type = 'premium' THEN 1 ELSE 0 END AS VARCHAR) FROM p WHERE 'is_premium' IN (SELECT name FROM feature_catalog))
SELECT feature_name, entity_id, value, 'ok' AS status, TIMESTAMP '2024-02-02 06:00:00' AS timestamp, DATE '2024-02-01' AS date FROM v
