SELECT endpoint, method, count(*) AS total_requests,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (status_code >= 500) AS server_errors,
       count(DISTINCT client_ip) AS distinct_clients
FROM api_logs
GROUP BY endpoint, method
