SELECT account_id, CAST(income / 1000 AS FLOAT) AS income_k FROM profile_extracts
