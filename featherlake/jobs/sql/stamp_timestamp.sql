SELECT customerID, TIMESTAMP '2024-02-02 06:00:00' AS timestamp FROM churn_extracts
