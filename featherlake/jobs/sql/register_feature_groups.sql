WITH c AS (SELECT group_name, arg_min_null(owner, request_id) AS owner FROM registration_requests GROUP BY group_name),
mx AS (SELECT coalesce(max(id), 0) AS m FROM feature_groups),
new AS (
  SELECT group_name, (SELECT m FROM mx) + row_number() OVER (ORDER BY group_name) AS id
  FROM c WHERE group_name IS NOT NULL AND group_name NOT IN (SELECT name FROM feature_groups))
SELECT c.group_name,
  CASE WHEN c.group_name IS NULL THEN 'rejected' WHEN g.id IS NOT NULL THEN 'exists' ELSE 'created' END AS outcome,
  coalesce(g.id, new.id) AS id,
  CASE WHEN c.group_name IS NULL THEN NULL WHEN g.id IS NOT NULL THEN g.owner ELSE c.owner END AS owner,
  CASE WHEN c.group_name IS NULL THEN NULL WHEN g.id IS NOT NULL THEN g.created_at
       ELSE TIMESTAMP '2024-04-01 00:00:00' END AS created_at
FROM c LEFT JOIN feature_groups g ON g.name = c.group_name LEFT JOIN new ON new.group_name = c.group_name
