-- the transformations of the standard catalog, reduced to whether they give a value
WITH results AS (
  SELECT 'tenure_months' AS feature_name, customerID AS entity_id, tenure IS NOT NULL AS filled FROM churn_extracts WHERE extract_date = DATE '2024-02-01'
  UNION ALL
  SELECT 'customer_gender' AS feature_name, customerID AS entity_id, gender IS NOT NULL AS filled FROM churn_extracts WHERE extract_date = DATE '2024-02-01'
  UNION ALL
  SELECT 'has_fiber_optic' AS feature_name, customerID AS entity_id, TRUE AS filled FROM churn_extracts WHERE extract_date = DATE '2024-02-01'
  UNION ALL
  SELECT 'uses_phone_service' AS feature_name, customerID AS entity_id, TRUE AS filled FROM churn_extracts WHERE extract_date = DATE '2024-02-01'
  UNION ALL
  SELECT 'monthly_charges' AS feature_name, customerID AS entity_id, MonthlyCharges IS NOT NULL AS filled FROM churn_extracts WHERE extract_date = DATE '2024-02-01'
  UNION ALL
  SELECT 'total_charges' AS feature_name, customerID AS entity_id, coalesce(regexp_full_match(trim(TotalCharges), '[+-]?[0-9]+(\.[0-9]+)?'), FALSE) AS filled FROM churn_extracts WHERE extract_date = DATE '2024-02-01'
  UNION ALL
  SELECT 'is_churned' AS feature_name, customerID AS entity_id, TRUE AS filled FROM churn_extracts WHERE extract_date = DATE '2024-02-01'
  UNION ALL
  SELECT 'senior_citizen' AS feature_name, customerID AS entity_id, SeniorCitizen IS NOT NULL AS filled FROM churn_extracts WHERE extract_date = DATE '2024-02-01'
  UNION ALL
  SELECT 'contract_type' AS feature_name, customerID AS entity_id, Contract IS NOT NULL AS filled FROM churn_extracts WHERE extract_date = DATE '2024-02-01'
  UNION ALL
  SELECT 'numeric_age', account_id, coalesce(regexp_full_match(trim(age), '[+-]?[0-9]+(\.[0-9]+)?'), FALSE) FROM profile_extracts WHERE CAST(updated_at AS DATE) = DATE '2024-02-01'
  UNION ALL
  SELECT 'income_k', account_id, income IS NOT NULL FROM profile_extracts WHERE CAST(updated_at AS DATE) = DATE '2024-02-01'
  UNION ALL
  SELECT 'is_premium', account_id, TRUE FROM profile_extracts WHERE CAST(updated_at AS DATE) = DATE '2024-02-01'),
stored AS (SELECT feature_name, count(*) AS n, count(DISTINCT entity_id) FILTER (WHERE filled) AS synced FROM results GROUP BY 1),
online AS (
  SELECT feature_name, count(*) AS n FROM (
    SELECT entity_id, feature_name FROM online_values
    UNION SELECT entity_id, feature_name FROM results WHERE filled AND entity_id IS NOT NULL) GROUP BY 1)
SELECT id AS feature_id, name AS feature_name, CASE WHEN stored.n > 0 THEN 'synced' ELSE 'missing' END AS status,
       coalesce(stored.n, 0) AS rows_stored, coalesce(synced, 0) AS values_synced, coalesce(online.n, 0) AS online_values_after
FROM feature_catalog LEFT JOIN stored ON name = stored.feature_name LEFT JOIN online ON name = online.feature_name
