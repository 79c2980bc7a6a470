SELECT account_id AS entity_id,
  CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(regexp_extract(trim(age, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS numeric_age,
  CAST(income / 1000 AS FLOAT) AS income_k,
  CASE WHEN plan_type = 'premium' THEN 1 ELSE 0 END AS is_premium
FROM profile_extracts
