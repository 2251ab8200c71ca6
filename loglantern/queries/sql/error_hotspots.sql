WITH whole AS (SELECT count(*) AS n, count(*) FILTER (status_code >= 400) AS errors FROM api_logs)
SELECT log_date, endpoint, method, client_ip, total_requests, error_count,
       (error_count / total_requests) / (errors / n) AS lift
FROM whole, (
  SELECT log_date, endpoint, method, client_ip, count(*) AS total_requests,
         count(*) FILTER (status_code >= 400) AS error_count
  FROM (SELECT *, "timestamp"::DATE AS log_date FROM {{logs}})
  GROUP BY CUBE (log_date, endpoint, method, client_ip)
  HAVING grouping(log_date, endpoint, method, client_ip) < 15
     AND grouping(log_date) = (log_date IS NULL)::INTEGER
     AND grouping(endpoint) = (endpoint IS NULL)::INTEGER
     AND grouping(method) = (method IS NULL)::INTEGER
     AND grouping(client_ip) = (client_ip IS NULL)::INTEGER
)
WHERE error_count >= 10 AND 1000 * error_count >= errors
  AND error_count * n >= 2 * errors * total_requests
