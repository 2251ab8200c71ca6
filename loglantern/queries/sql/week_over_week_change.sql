SELECT endpoint,
       CASE WHEN max(age) < 7 THEN 'NEW' WHEN min(age) >= 7 THEN 'GONE' ELSE 'BOTH' END AS presence,
       count(*) FILTER (age >= 7) AS previous_requests, count(*) FILTER (age < 7) AS current_requests,
       avg(percent) FILTER (age >= 7) AS previous_error_rate,
       avg(percent) FILTER (age < 7) AS current_error_rate,
       avg(response_time_ms) FILTER (age >= 7) AS previous_avg_ms,
       avg(response_time_ms) FILTER (age < 7) AS current_avg_ms,
       CASE WHEN previous_avg_ms > 0 THEN current_avg_ms / previous_avg_ms END AS latency_ratio
FROM (
  SELECT *, max("timestamp"::DATE) OVER () - "timestamp"::DATE AS age,
         CASE WHEN status_code >= 400 THEN 100 ELSE 0 END AS percent
  FROM {{logs}}
)
WHERE age < 14
GROUP BY endpoint
