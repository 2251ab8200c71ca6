SELECT batch_id[:10]::DATE AS stat_date, endpoint, count(DISTINCT bucket) AS site_count,
       sum(s.total_requests)::BIGINT AS total_requests,
       coalesce(sum(s.error_count), 0)::BIGINT AS error_count,
       100 * coalesce(sum(s.error_count), 0) / sum(s.total_requests) AS error_rate,
       sum(s.avg_response_time_ms * s.total_requests)
         / sum(s.total_requests) FILTER (s.avg_response_time_ms IS NOT NULL) AS avg_response_time_ms
FROM {{snapshot_stats}} AS s
WHERE is_last_of_hour AND s.total_requests > 0
GROUP BY 1, 2
