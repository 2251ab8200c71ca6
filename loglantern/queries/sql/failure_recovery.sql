SELECT endpoint, count(*) AS failures, count(wait) AS recovered,
       avg(wait) / 1000000 AS avg_wait_seconds, max(wait) / 1000000 AS max_wait_seconds
FROM (
  SELECT endpoint, status_code,
         min(epoch_us("timestamp")) FILTER (status_code BETWEEN 200 AND 399) OVER (
           PARTITION BY client_ip, endpoint, method ORDER BY epoch_us("timestamp")
           RANGE BETWEEN 1 FOLLOWING AND 300000000 FOLLOWING) - epoch_us("timestamp") AS wait
  FROM api_logs
  WHERE client_ip IS NOT NULL AND "timestamp" IS NOT NULL AND endpoint IS NOT NULL
    AND method IS NOT NULL
)
WHERE status_code >= 500
GROUP BY endpoint
