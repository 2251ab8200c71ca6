SELECT batch_id, endpoint, rule, value, message FROM {{hourly_stats}}, {{broken_rules}}
