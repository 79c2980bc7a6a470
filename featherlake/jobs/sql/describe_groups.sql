SELECT i.id, g.id IS NOT NULL AS found, g.name, g.description, g.owner, g.created_at
FROM range(1, 11) AS i(id) LEFT JOIN feature_groups g ON g.id = i.id
