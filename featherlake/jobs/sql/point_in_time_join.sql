WITH r AS (SELECT request_id, entity_id, as_of FROM feature_requests WHERE as_of IS NOT NULL),
h AS (SELECT * FROM feature_history
      WHERE entity_id IS NOT NULL AND timestamp IS NOT NULL
        AND feature_name IN ('tenure_months', 'monthly_charges', 'has_fiber_optic')),
ranked AS (
  SELECT r.request_id, r.as_of, h.feature_name, h.timestamp, h.tenure_months, h.monthly_charges, h.has_fiber_optic,
         row_number() OVER (PARTITION BY r.request_id, h.feature_name ORDER BY h.timestamp DESC, h.seq DESC, CASE WHEN h.feature_name = 'tenure_months' THEN h.tenure_months END DESC NULLS LAST, CASE WHEN h.feature_name = 'monthly_charges' THEN h.monthly_charges END DESC NULLS LAST, CASE WHEN h.feature_name = 'has_fiber_optic' THEN h.has_fiber_optic END DESC NULLS LAST) AS rn
  FROM r JOIN h ON h.entity_id = r.entity_id AND h.timestamp <= r.as_of),
m AS (SELECT m0.*, TRUE AS ok FROM ranked m0  WHERE m0.rn = 1)
SELECT r.request_id, r.entity_id, r.as_of, max(m.tenure_months) FILTER (WHERE m.feature_name = 'tenure_months' AND m.ok) AS tenure_months, max(m.monthly_charges) FILTER (WHERE m.feature_name = 'monthly_charges' AND m.ok) AS monthly_charges, max(m.has_fiber_optic) FILTER (WHERE m.feature_name = 'has_fiber_optic' AND m.ok) AS has_fiber_optic
FROM r LEFT JOIN m ON m.request_id = r.request_id
GROUP BY r.request_id, r.entity_id, r.as_of
