SELECT customerID, TotalCharges,
  CASE WHEN regexp_full_match(trim(TotalCharges, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN CAST(trim(TotalCharges, ' ') AS FLOAT) END AS total_charges
FROM churn_extracts
