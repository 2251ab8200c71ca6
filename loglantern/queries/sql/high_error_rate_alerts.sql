SELECT batch_id, endpoint, total_requests, error_count, error_rate, avg_response_time_ms, rules.*
FROM {{hourly_stats}}, {{broken_rules}} AS rules
WHERE rule = 'HIGH_ERROR_RATE'
