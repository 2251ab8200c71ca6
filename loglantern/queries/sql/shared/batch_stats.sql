-- Statistics per current, well-formed batch and endpoint.
SELECT bucket, batch_id, endpoint, count(*) AS total_requests,
       count(*) FILTER (status_code >= 400) AS error_count,
       {{snapshot_rate}} AS error_rate, {{snapshot_mean}} AS avg_response_time_ms
FROM {{batch_logs}}
GROUP BY bucket, batch_id, endpoint
