SELECT endpoint, count(*) AS total_requests, count(*) FILTER (status_code >= 400) AS error_count,
       {{report_rate}} AS error_rate_pct, {{report_mean}} AS avg_response_time_ms
FROM api_logs
GROUP BY endpoint
ORDER BY error_rate_pct DESC, endpoint NULLS FIRST
