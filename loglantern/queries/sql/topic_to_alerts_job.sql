SELECT batch_id, endpoint, rule, value, total_requests, error_count
FROM (
  SELECT batch_id, endpoint, count(*) AS total_requests,
         count(*) FILTER (status_code >= 400) AS error_count,
         {{snapshot_rate}} AS error_rate, {{snapshot_mean}} AS avg_response_time_ms
  FROM {{messages}}
  GROUP BY batch_id, endpoint
), {{broken_rules}}
