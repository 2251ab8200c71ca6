SELECT endpoint, {{report_mean}} AS avg_response_time_ms,
       max(response_time_ms) AS max_response_time_ms, min(response_time_ms) AS min_response_time_ms
FROM api_logs
GROUP BY endpoint
ORDER BY avg_response_time_ms DESC NULLS LAST, endpoint NULLS FIRST
