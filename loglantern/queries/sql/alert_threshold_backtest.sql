WITH settings AS (
  SELECT rule, unnest(thresholds)::DOUBLE AS threshold, min_requests
  FROM (VALUES ('HIGH_ERROR_RATE', [10, 20, 30, 50]), ('SLOW_ENDPOINT', [250, 500, 1000, 2000]))
         AS rules (rule, thresholds),
       (VALUES (1), (10)) AS volumes (min_requests)
), alerts AS (
  SELECT settings.*, total_requests, [endpoint] AS endpoint,
         lag(hour_start) OVER (PARTITION BY rule, threshold, min_requests, endpoint
                               ORDER BY hour_start)
           IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS is_new
  FROM settings
  JOIN {{hourly_stats}}
    ON total_requests >= min_requests
   AND if(rule = 'HIGH_ERROR_RATE', error_rate, avg_response_time_ms) > threshold
)
SELECT rule, threshold, min_requests, count(total_requests) AS alerts,
       count(*) FILTER (is_new) AS episodes,
       coalesce(sum(total_requests), 0)::BIGINT AS requests_covered,
       count(DISTINCT endpoint) AS endpoint_count
FROM settings LEFT JOIN alerts USING (rule, threshold, min_requests)
WHERE EXISTS (FROM api_logs WHERE "timestamp" IS NOT NULL)
GROUP BY rule, threshold, min_requests
ORDER BY rule, threshold, min_requests
