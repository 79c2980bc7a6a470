WITH c AS (
  SELECT r.request_id, h.feature_name, h.timestamp, h.seq, h.date, h.date <= CAST(r.as_of AS DATE) AS known,
         CASE h.feature_name WHEN 'tenure_months' THEN CAST(tenure_months AS VARCHAR) WHEN 'customer_gender' THEN customer_gender WHEN 'has_fiber_optic' THEN CAST(has_fiber_optic AS VARCHAR) WHEN 'uses_phone_service' THEN CAST(uses_phone_service AS VARCHAR) WHEN 'monthly_charges' THEN CAST(monthly_charges AS VARCHAR) WHEN 'total_charges' THEN CAST(total_charges AS VARCHAR) WHEN 'is_churned' THEN CAST(is_churned AS VARCHAR) WHEN 'numeric_age' THEN CAST(numeric_age AS VARCHAR) WHEN 'income_k' THEN CAST(income_k AS VARCHAR) WHEN 'is_premium' THEN CAST(is_premium AS VARCHAR) END AS v
  FROM burst_requests r JOIN burst_history h ON h.entity_id = r.entity_id AND h.timestamp <= r.as_of),
newest AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY request_id, feature_name ORDER BY timestamp DESC, seq DESC) = 1),
served AS (SELECT * FROM c WHERE known
           QUALIFY row_number() OVER (PARTITION BY request_id, feature_name ORDER BY timestamp DESC, seq DESC) = 1)
SELECT n.request_id, n.feature_name, n.v AS training_value, s.v AS served_value, n.timestamp AS stamped_at, n.date AS stored_on
FROM newest n LEFT JOIN served s USING (request_id, feature_name) WHERE NOT n.known
