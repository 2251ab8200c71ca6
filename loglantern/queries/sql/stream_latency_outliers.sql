SELECT msg_partition, msg_offset, endpoint, response_time_ms, limit_ms
FROM {{messages}}
JOIN (
  SELECT endpoint,
         list(response_time_ms ORDER BY response_time_ms)[(99 * count(*) + 99) // 100] AS limit_ms
  FROM api_logs
  WHERE response_time_ms >= 0
  GROUP BY endpoint
  HAVING count(*) >= 100
) USING (endpoint)
WHERE response_time_ms > limit_ms
