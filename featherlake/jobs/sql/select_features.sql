SELECT 'tenure_months' AS feature_name, customerID AS entity_id, CAST(tenure AS VARCHAR) AS value FROM churn_extracts
UNION ALL SELECT 'customer_gender', customerID, gender FROM churn_extracts
UNION ALL SELECT 'monthly_charges', customerID, CAST(MonthlyCharges AS VARCHAR) FROM churn_extracts
UNION ALL SELECT 'total_charges', customerID, TotalCharges FROM churn_extracts
UNION ALL SELECT 'senior_citizen', customerID, CAST(SeniorCitizen AS VARCHAR) FROM churn_extracts
UNION ALL SELECT 'contract_type', customerID, Contract FROM churn_extracts
