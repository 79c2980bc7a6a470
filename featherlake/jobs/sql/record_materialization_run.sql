SELECT id, name,
  CASE WHEN name IN ('tenure_months', 'has_fiber_optic', 'monthly_charges') THEN TIMESTAMP '2024-02-02 06:00:00' ELSE last_updated END AS last_updated
FROM feature_catalog
