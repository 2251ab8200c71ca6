SELECT h.endpoint, h.hour_start, h.total_requests AS hour_requests, count(*) AS requests_24h,
       count(*) FILTER (status_code >= 400) AS errors_24h,
       100 * errors_24h / requests_24h AS error_rate_24h,
       avg(response_time_ms) AS avg_response_time_24h
FROM {{hourly_stats}} AS h
JOIN {{logs}} AS l
  ON l.endpoint IS NOT DISTINCT FROM h.endpoint
 AND l."timestamp" >= h.hour_start - INTERVAL 23 HOUR
 AND l."timestamp" < h.hour_start + INTERVAL 1 HOUR
GROUP BY 1, 2, 3
