SELECT client_ip, min("timestamp") FILTER (denied) AS first_denied,
       max("timestamp") FILTER (denied) AS last_denied, count(*) FILTER (denied) AS denials,
       count(DISTINCT endpoint) FILTER (denied) AS endpoint_count,
       min("timestamp") FILTER (NOT denied) AS succeeded_at
FROM (
  SELECT *, status_code IN (401, 403) AS denied,
         count(*) FILTER (NOT denied) OVER (
           PARTITION BY client_ip ORDER BY "timestamp", denied DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_successes
  FROM {{logs}}
  WHERE client_ip IS NOT NULL AND "timestamp" IS NOT NULL
    AND (status_code IN (401, 403) OR status_code BETWEEN 200 AND 399)
)
GROUP BY client_ip, earlier_successes
HAVING denials >= 10
