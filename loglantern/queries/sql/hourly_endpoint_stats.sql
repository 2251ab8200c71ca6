SELECT batch_id, endpoint, total_requests, error_count, error_rate, avg_response_time_ms
FROM {{hourly_stats}}
