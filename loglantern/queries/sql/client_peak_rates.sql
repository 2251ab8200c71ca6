SELECT client_ip, count(*) AS total_requests, max(recent) AS peak_load,
       first("timestamp" ORDER BY recent DESC, "timestamp") AS peak_at,
       count(*) FILTER (recent > 20) AS over_limit
FROM (
  SELECT *, count(*) OVER (PARTITION BY client_ip ORDER BY epoch_us("timestamp")
                           RANGE 59999999 PRECEDING) AS recent
  FROM {{logs}}
  WHERE client_ip IS NOT NULL AND "timestamp" IS NOT NULL
)
GROUP BY client_ip
