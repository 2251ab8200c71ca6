SELECT batch_id, landed_records, snapshot_key, endpoint_count, total_requests, error_count,
       alert_count,
       CASE WHEN snapshot_key = max(snapshot_key) OVER () THEN alert_count END AS checked_alerts
FROM (
  SELECT coalesce(strftime("timestamp", '%Y-%m-%d-%H-00'), 'undated') AS batch_id,
         count(*) AS landed_records
  FROM {{logs}} GROUP BY ALL
) LEFT JOIN (
  SELECT batch_id, 'processed/results_' || batch_id || '.json' AS snapshot_key,
         count(*) AS endpoint_count, sum(total_requests)::BIGINT AS total_requests,
         sum(error_count)::BIGINT AS error_count,
         count(*) FILTER (error_rate > 30) + count(*) FILTER (avg_response_time_ms > 500)
           AS alert_count
  FROM {{hourly_stats}} GROUP BY batch_id
) USING (batch_id)
