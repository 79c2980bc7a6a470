WITH r AS (
  SELECT q.*, g.id AS gid, c.name IS NOT NULL AS known
  FROM registration_requests q
  LEFT JOIN feature_groups g ON g.name = q.group_name
  LEFT JOIN feature_catalog c ON c.name = q.name),
pre AS (
  SELECT *, CASE WHEN name IS NULL THEN 'no_name' WHEN data_type IS NULL THEN 'no_type'
                 WHEN group_name IS NOT NULL AND gid IS NULL THEN 'unknown_group'
                 WHEN known THEN 'exists' END AS failed
  FROM r),
firsts AS (SELECT name, min(request_id) AS first_id FROM pre WHERE failed IS NULL GROUP BY name),
decided AS (
  SELECT pre.*, coalesce(failed, CASE WHEN request_id = first_id THEN 'accepted' ELSE 'duplicate' END) AS outcome
  FROM pre LEFT JOIN firsts USING (name)),
mx AS (SELECT coalesce(max(id), 0) AS m FROM feature_catalog),
acc AS (SELECT request_id, (SELECT m FROM mx) + row_number() OVER (ORDER BY request_id) AS feature_id
        FROM decided WHERE outcome = 'accepted')
SELECT d.request_id, d.name, d.outcome, acc.feature_id,
  CASE WHEN d.outcome = 'accepted' THEN d.gid END AS feature_group_id,
  CAST(coalesce(d.version, 1) AS INTEGER) AS version
FROM decided d LEFT JOIN acc USING (request_id)
