SELECT endpoint, upper_ms::BIGINT AS upper_ms,
       count(*) FILTER (response_time_ms > lower_ms AND coalesce(response_time_ms <= upper_ms, true))
         AS request_count,
       count(*) FILTER (coalesce(response_time_ms <= upper_ms, true)) / count(*) AS cumulative_share
FROM api_logs,
     (VALUES (-1, 50), (50, 100), (100, 250), (250, 500), (500, 1000), (1000, 2000), (2000, 10000),
             (10000, NULL)) AS bands(lower_ms, upper_ms)
WHERE response_time_ms >= 0
GROUP BY 1, 2
