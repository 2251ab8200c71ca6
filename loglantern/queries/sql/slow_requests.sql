SELECT * EXCLUDE (client_ip, request_id)
FROM {{records}}
WHERE response_time_ms > 500
