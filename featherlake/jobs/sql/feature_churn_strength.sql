WITH l AS (SELECT DISTINCT customerID, extract_date, Churn FROM churn_extracts WHERE Churn IS NOT NULL),
h AS (SELECT entity_id, feature_name, timestamp, seq, CASE feature_name WHEN 'tenure_months' THEN CAST(tenure_months AS DOUBLE) WHEN 'has_fiber_optic' THEN CAST(has_fiber_optic AS DOUBLE) WHEN 'uses_phone_service' THEN CAST(uses_phone_service AS DOUBLE) WHEN 'monthly_charges' THEN CAST(monthly_charges AS DOUBLE) WHEN 'total_charges' THEN CAST(total_charges AS DOUBLE) WHEN 'is_churned' THEN CAST(is_churned AS DOUBLE) WHEN 'numeric_age' THEN CAST(numeric_age AS DOUBLE) WHEN 'income_k' THEN CAST(income_k AS DOUBLE) WHEN 'is_premium' THEN CAST(is_premium AS DOUBLE) END AS x
  FROM feature_history WHERE feature_name IN ('tenure_months', 'has_fiber_optic', 'uses_phone_service', 'monthly_charges', 'total_charges', 'is_churned', 'numeric_age', 'income_k', 'is_premium')),
m AS (SELECT l.*, h.feature_name, h.x FROM l JOIN h ON h.entity_id = l.customerID AND h.timestamp <= CAST(l.extract_date AS TIMESTAMP)
      QUALIFY row_number() OVER (PARTITION BY l.customerID, l.extract_date, l.Churn, h.feature_name ORDER BY h.timestamp DESC, h.seq DESC) = 1),
v AS (SELECT feature_name, Churn = 'Yes' AS yes, x FROM m WHERE x IS NOT NULL),
ranked AS (SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY feature_name, x) - 1) / 2 AS place FROM v WINDOW w AS (PARTITION BY feature_name ORDER BY x)),
s AS (SELECT feature_name, count(*) AS n, count(*) FILTER (WHERE yes) AS a, sum(place) FILTER (WHERE yes) AS places FROM ranked GROUP BY feature_name)
SELECT f.feature_name, coalesce(n, 0) AS rows_with_value, coalesce(a, 0) AS churned_rows,
       (places - a * (a + 1) / 2) / nullif(CAST(a AS DOUBLE) * (n - a), 0) AS strength
FROM (SELECT DISTINCT feature_name FROM h) f LEFT JOIN s USING (feature_name)
