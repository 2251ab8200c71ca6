SELECT row_number() OVER (
         PARTITION BY endpoint
         ORDER BY response_time_ms DESC, "timestamp" NULLS FIRST, request_id NULLS FIRST,
                  client_ip NULLS FIRST, method NULLS FIRST, status_code NULLS FIRST
       )::INTEGER AS place, *
FROM {{logs}}
WHERE response_time_ms > 500
QUALIFY place <= 5
