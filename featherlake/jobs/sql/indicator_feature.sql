SELECT customerID AS entity_id,
  CASE WHEN InternetService = 'Fiber optic' THEN 1 ELSE 0 END AS has_fiber_optic
FROM churn_extracts
