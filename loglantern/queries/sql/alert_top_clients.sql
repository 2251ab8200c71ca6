SELECT endpoint, hour_start,
       row_number() OVER (PARTITION BY endpoint, hour_start
                          ORDER BY client_errors DESC, client_ip NULLS FIRST)::INTEGER AS place,
       client_ip, client_requests, client_errors, alert_errors,
       client_errors / alert_errors AS error_share
FROM (
  SELECT endpoint, date_trunc('hour', "timestamp") AS hour_start, client_ip,
         count(*) AS client_requests, count(*) FILTER (status_code >= 400) AS client_errors,
         (sum(client_errors) OVER same_hour)::BIGINT AS alert_errors,
         sum(client_requests) OVER same_hour AS requests
  FROM {{logs}}
  WHERE "timestamp" IS NOT NULL
  GROUP BY 1, 2, 3
  WINDOW same_hour AS (PARTITION BY endpoint, hour_start)
)
WHERE client_errors > 0 AND 20000 * alert_errors > 6001 * requests
QUALIFY place <= 3
