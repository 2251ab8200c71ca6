SELECT client_ip, min("timestamp") AS started_at, max("timestamp") AS ended_at,
       count(*) AS total_requests, count(*) FILTER (status_code >= 400) AS error_count,
       count(*) FILTER (response_time_ms > 500) AS slow_count,
       count(DISTINCT endpoint) AS endpoint_count
FROM (
  SELECT *, count_if(opens) OVER (PARTITION BY client_ip ORDER BY "timestamp") AS visit
  FROM (
    SELECT *, coalesce("timestamp" > INTERVAL 30 MINUTE + lag("timestamp") OVER (
                PARTITION BY client_ip ORDER BY "timestamp"), true) AS opens
    FROM {{logs}}
    WHERE client_ip IS NOT NULL AND "timestamp" IS NOT NULL
  )
)
GROUP BY client_ip, visit
