WITH h AS (SELECT DISTINCT seq, entity_id, timestamp, monthly_charges AS x FROM burst_history
           WHERE feature_name = 'monthly_charges' AND monthly_charges IS NOT NULL)
SELECT r.request_id, r.entity_id, r.as_of,
  count(x) FILTER (WHERE timestamp >= as_of - INTERVAL 168 HOUR) AS updates_7d, count(x) AS updates_30d,
  round(avg(x) FILTER (WHERE timestamp >= as_of - INTERVAL 168 HOUR), 9) AS charges_avg_7d, round(avg(x), 9) AS charges_avg_30d,
  min(x) AS charges_min_30d, max(x) AS charges_max_30d
FROM burst_requests r LEFT JOIN h ON h.entity_id = r.entity_id AND h.timestamp BETWEEN as_of - INTERVAL 720 HOUR AND as_of
GROUP BY ALL
