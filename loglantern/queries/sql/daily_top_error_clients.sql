WITH leaders AS (
  SELECT "timestamp"::DATE AS log_date, client_ip, count(*) AS total_requests,
         count(*) FILTER (status_code >= 400) AS error_count,
         row_number() OVER (
           PARTITION BY log_date ORDER BY error_count DESC, client_ip NULLS FIRST)::INTEGER AS place
  FROM {{logs}}
  WHERE "timestamp" IS NOT NULL
  GROUP BY 1, 2
  HAVING error_count > 0
  QUALIFY place <= 10
)
SELECT t.log_date, t.place, t.client_ip, t.total_requests, t.error_count, y.place AS previous_place
FROM leaders AS t
LEFT JOIN leaders AS y ON y.log_date = t.log_date - 1 AND y.client_ip IS NOT DISTINCT FROM t.client_ip
