SELECT customerID AS entity_id, 'tenure_months' AS feature_name, CAST(tenure AS VARCHAR) AS value FROM churn_extracts
UNION ALL SELECT customerID, 'monthly_charges', CAST(MonthlyCharges AS VARCHAR) FROM churn_extracts
UNION ALL SELECT customerID, 'customer_gender', gender FROM churn_extracts
