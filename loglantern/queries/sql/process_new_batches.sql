SELECT bucket, batch_id, endpoint, rule, value, total_requests
FROM {{batch_stats}}, {{broken_rules}}
