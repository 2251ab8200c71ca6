SELECT bucket, batch_id, endpoint, rules.*
FROM {{snapshot_stats}}, {{broken_rules}} AS rules
WHERE is_newest
