SELECT feature_name, max(date) AS last_date,
  date_diff('microsecond', CAST(max(date) AS TIMESTAMP), TIMESTAMP '2024-04-01 00:00:00') / 1e6 AS freshness_seconds
FROM feature_history WHERE feature_name IS NOT NULL GROUP BY feature_name
