SELECT row_number() OVER (
         ORDER BY error_rate_pct DESC, error_count DESC, client_ip NULLS FIRST)::INTEGER AS place, *
FROM (
  SELECT client_ip, count(*) AS total_requests, count(*) FILTER (status_code >= 400) AS error_count,
         {{report_rate}} AS error_rate_pct
  FROM api_logs
  GROUP BY client_ip
)
WHERE total_requests >= 20 AND error_count > 0
QUALIFY place <= 10
ORDER BY place
