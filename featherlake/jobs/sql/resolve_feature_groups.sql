SELECT r.request_id, r.group_name, g.id AS feature_group_id,
  (r.group_name IS NULL OR g.id IS NOT NULL) AS resolved
FROM registration_requests r LEFT JOIN feature_groups g ON g.name = r.group_name
