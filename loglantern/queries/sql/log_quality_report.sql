SELECT "timestamp"::DATE AS log_date, count(*) AS total_rows,
       count(*) FILTER (copy_number > 1) AS repeated_rows,
       count(*) FILTER ("timestamp" IS NULL OR endpoint IS NULL OR method IS NULL
         OR status_code IS NULL OR response_time_ms IS NULL OR client_ip IS NULL
         OR request_id IS NULL) AS incomplete_rows,
       count(*) FILTER (status_code < 100 OR status_code > 599) AS invalid_status,
       count(*) FILTER (response_time_ms < 0) AS negative_latency,
       count(*) FILTER (method NOT IN ('GET', 'POST', 'PUT', 'DELETE')) AS unknown_method,
       count(DISTINCT request_id) FILTER (rows_with_id > 1) AS reused_request_ids
FROM (
  SELECT *, count_if(copy_number = 1) OVER (PARTITION BY "timestamp"::DATE, request_id) AS rows_with_id
  FROM (
    SELECT *, row_number() OVER (PARTITION BY "timestamp", endpoint, method, status_code,
                                 response_time_ms, client_ip, request_id) AS copy_number
    FROM {{logs}}
  )
)
GROUP BY 1
