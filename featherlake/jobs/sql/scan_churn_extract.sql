SELECT customerID, tenure, MonthlyCharges,
  CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(TotalCharges, ' ') AS FLOAT) END AS TotalCharges,
  InternetService, extract_date
FROM churn_extracts
