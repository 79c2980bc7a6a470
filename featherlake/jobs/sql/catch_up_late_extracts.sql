SELECT customerID AS entity_id, extract_date AS date, tenure AS tenure_months,
       CASE WHEN InternetService = 'Fiber optic' THEN 1 ELSE 0 END AS has_fiber_optic,
       MonthlyCharges AS monthly_charges, loaded_at > TIMESTAMP '2024-02-15 00:00:00' AS added
FROM churn_extracts
WHERE loaded_at <= TIMESTAMP '2024-03-01 00:00:00' AND extract_date IN (
  SELECT extract_date FROM churn_extracts
  WHERE loaded_at > TIMESTAMP '2024-02-15 00:00:00' AND loaded_at <= TIMESTAMP '2024-03-01 00:00:00')
