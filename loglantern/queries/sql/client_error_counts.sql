SELECT client_ip, count(*) AS total_requests, count(*) FILTER (status_code >= 400) AS error_count
FROM api_logs
GROUP BY client_ip
HAVING bool_or(status_code >= 400)
