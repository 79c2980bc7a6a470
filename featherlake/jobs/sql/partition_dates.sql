SELECT DISTINCT date, 'date=' || strftime(date, '%Y-%m-%d') AS folder, CAST(date AS TIMESTAMP) AS midnight
FROM feature_history WHERE date IS NOT NULL
