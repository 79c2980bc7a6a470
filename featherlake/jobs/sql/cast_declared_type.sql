SELECT o.entity_id, o.feature_name, c.data_type,
  CASE WHEN c.data_type IN ('int', 'boolean') THEN TRY_CAST(o.value AS INTEGER) END AS int_value,
  CASE WHEN c.data_type = 'float' THEN TRY_CAST(o.value AS DOUBLE) END AS double_value,
  CASE WHEN c.data_type = 'string' THEN o.value END AS string_value
FROM online_values o LEFT JOIN feature_catalog c ON c.name = o.feature_name
