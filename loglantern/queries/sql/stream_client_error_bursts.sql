SELECT client_ip, min("timestamp") AS first_error, max("timestamp") AS last_error,
       count(*) AS error_count, count(*) FILTER (status_code >= 500) AS server_errors
FROM (
  SELECT *, count_if(opens) OVER (PARTITION BY client_ip ORDER BY "timestamp") AS burst
  FROM (
    SELECT *, coalesce("timestamp" > INTERVAL 60 SECOND + lag("timestamp") OVER (
                PARTITION BY client_ip ORDER BY "timestamp"), true) AS opens
    FROM {{logs}}
    WHERE status_code >= 400 AND client_ip IS NOT NULL AND "timestamp" IS NOT NULL
  )
)
GROUP BY client_ip, burst
HAVING count(*) >= 10
