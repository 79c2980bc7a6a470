WITH p AS (SELECT * FROM profile_extracts WHERE account_id IS NOT NULL AND CAST(updated_at AS DATE) = DATE '2024-02-01')
SELECT account_id AS entity_id, 'numeric_age' AS feature_name, CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(regexp_extract(trim(age, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS numeric_age, CAST(NULL AS FLOAT) AS income_k, CAST(NULL AS INTEGER) AS is_premium, TIMESTAMP '2024-02-02 06:00:00' AS timestamp, DATE '2024-02-01' AS date FROM p
UNION ALL SELECT account_id, 'income_k', NULL, CAST(income / 1000 AS FLOAT), NULL, TIMESTAMP '2024-02-02 06:00:00', DATE '2024-02-01' FROM p
UNION ALL SELECT account_id, 'is_premium', NULL, NULL, CASE WHEN plan_type = 'premium' THEN 1 ELSE 0 END, TIMESTAMP '2024-02-02 06:00:00', DATE '2024-02-01' FROM p
