WITH l AS (
  SELECT DISTINCT customerID AS entity_id, extract_date AS label_date, Churn FROM churn_extracts
  WHERE customerID IS NOT NULL AND Churn IS NOT NULL),
h AS (SELECT * FROM feature_history
      WHERE entity_id IS NOT NULL AND timestamp IS NOT NULL
        AND feature_name IN ('tenure_months', 'monthly_charges', 'has_fiber_optic', 'uses_phone_service')),
ranked AS (
  SELECT l.entity_id, l.label_date, l.Churn, h.feature_name, h.timestamp, h.tenure_months, h.monthly_charges, h.has_fiber_optic, h.uses_phone_service,
         row_number() OVER (PARTITION BY l.entity_id, l.label_date, l.Churn, h.feature_name
                            ORDER BY h.timestamp DESC, h.seq DESC, CASE WHEN h.feature_name = 'tenure_months' THEN h.tenure_months END DESC NULLS LAST, CASE WHEN h.feature_name = 'monthly_charges' THEN h.monthly_charges END DESC NULLS LAST, CASE WHEN h.feature_name = 'has_fiber_optic' THEN h.has_fiber_optic END DESC NULLS LAST, CASE WHEN h.feature_name = 'uses_phone_service' THEN h.uses_phone_service END DESC NULLS LAST) AS rn
  FROM l JOIN h ON h.entity_id = l.entity_id AND h.timestamp <= CAST(l.label_date AS TIMESTAMP)),
m AS (SELECT m0.*, (c.ttl_days IS NULL OR m0.timestamp >= CAST(m0.label_date AS TIMESTAMP) - c.ttl_days * INTERVAL 1 DAY) AS ok
      FROM ranked m0 LEFT JOIN feature_catalog c ON c.name = m0.feature_name WHERE m0.rn = 1)
SELECT l.entity_id, l.label_date, CASE WHEN l.Churn = 'Yes' THEN 1 ELSE 0 END AS label, max(m.tenure_months) FILTER (WHERE m.feature_name = 'tenure_months' AND m.ok) AS tenure_months, max(m.monthly_charges) FILTER (WHERE m.feature_name = 'monthly_charges' AND m.ok) AS monthly_charges, max(m.has_fiber_optic) FILTER (WHERE m.feature_name = 'has_fiber_optic' AND m.ok) AS has_fiber_optic, max(m.uses_phone_service) FILTER (WHERE m.feature_name = 'uses_phone_service' AND m.ok) AS uses_phone_service
FROM l LEFT JOIN m ON m.entity_id = l.entity_id AND m.label_date = l.label_date AND m.Churn = l.Churn
GROUP BY l.entity_id, l.label_date, l.Churn
