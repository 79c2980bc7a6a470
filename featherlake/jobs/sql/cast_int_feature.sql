SELECT account_id, age, CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(regexp_extract(trim(age, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS numeric_age FROM profile_extracts
