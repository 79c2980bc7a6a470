SELECT i.id, c.id IS NOT NULL AS found, c.name, c.data_type, c.feature_group_id, c.ttl_days, c.version
FROM range(1, 201) AS i(id) LEFT JOIN feature_catalog c ON c.id = i.id
