SELECT row_number() OVER (ORDER BY error_count DESC, client_ip NULLS FIRST)::INTEGER AS place, *
FROM (
  SELECT client_ip, count(*) AS total_requests, count(*) FILTER (status_code >= 400) AS error_count
  FROM {{messages}}
  GROUP BY client_ip
)
WHERE error_count > 0
QUALIFY place <= 10
