SELECT endpoint, n AS measured_requests, sorted[(50 * n + 99) // 100] AS p50_ms,
       sorted[(95 * n + 99) // 100] AS p95_ms, sorted[(99 * n + 99) // 100] AS p99_ms,
       slow / n AS slow_share
FROM (
  SELECT endpoint, count(*) AS n, count(*) FILTER (response_time_ms > 500) AS slow,
         list(response_time_ms ORDER BY response_time_ms) AS sorted
  FROM api_logs
  WHERE response_time_ms >= 0
  GROUP BY endpoint
)
