WITH r AS (
  SELECT DISTINCT seq, feature_name, date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' AS b,
         date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31' AS c,
         CASE feature_name WHEN 'tenure_months' THEN CAST(tenure_months AS DOUBLE) WHEN 'has_fiber_optic' THEN CAST(has_fiber_optic AS DOUBLE) WHEN 'uses_phone_service' THEN CAST(uses_phone_service AS DOUBLE) WHEN 'monthly_charges' THEN CAST(monthly_charges AS DOUBLE) WHEN 'total_charges' THEN CAST(total_charges AS DOUBLE) WHEN 'is_churned' THEN CAST(is_churned AS DOUBLE) WHEN 'numeric_age' THEN CAST(numeric_age AS DOUBLE) WHEN 'income_k' THEN CAST(income_k AS DOUBLE) WHEN 'is_premium' THEN CAST(is_premium AS DOUBLE) END AS x, CASE feature_name WHEN 'customer_gender' THEN customer_gender END AS t
  FROM feature_history
  WHERE feature_name IN ('tenure_months', 'customer_gender', 'has_fiber_optic', 'uses_phone_service', 'monthly_charges', 'total_charges', 'is_churned', 'numeric_age', 'income_k', 'is_premium')),
p AS (SELECT * FROM r WHERE b OR c),
totals AS (
  SELECT feature_name, count(*) FILTER (WHERE b) AS baseline_rows, count(*) FILTER (WHERE c) AS current_rows,
         count(*) FILTER (WHERE b AND (x IS NOT NULL OR t IS NOT NULL)) AS fb,
         count(*) FILTER (WHERE c AND (x IS NOT NULL OR t IS NOT NULL)) AS fc
  FROM p GROUP BY feature_name),
per_value AS (SELECT feature_name, x, t, count(*) FILTER (WHERE b) AS nb, count(*) FILTER (WHERE c) AS nc
              FROM p WHERE x IS NOT NULL OR t IS NOT NULL GROUP BY ALL),
running AS (SELECT feature_name, sum(nb) OVER w AS nb, sum(nc) OVER w AS nc FROM per_value WHERE x IS NOT NULL
            WINDOW w AS (PARTITION BY feature_name ORDER BY x)),
d AS (
  SELECT feature_name, max(abs(nb / fb - nc / fc)) AS drift FROM running JOIN totals USING (feature_name)
  WHERE fb > 0 AND fc > 0 GROUP BY feature_name
  UNION ALL
  SELECT feature_name, sum(abs(nb / fb - nc / fc)) / 2 FROM per_value JOIN totals USING (feature_name)
  WHERE t IS NOT NULL AND fb > 0 AND fc > 0 GROUP BY feature_name)
SELECT feature_name, baseline_rows, current_rows,
       (baseline_rows - fb) / nullif(baseline_rows, 0) AS baseline_null_share,
       (current_rows - fc) / nullif(current_rows, 0) AS current_null_share, drift
FROM totals LEFT JOIN d USING (feature_name)
