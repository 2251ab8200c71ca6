SELECT route, count(DISTINCT endpoint) AS path_count, count(*) AS total_requests,
       count(*) FILTER (status_code >= 400) AS error_count,
       avg(response_time_ms) AS avg_response_time_ms
FROM {{routed_logs}}
GROUP BY route
