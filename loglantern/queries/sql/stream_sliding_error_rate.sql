SELECT endpoint, time_bucket(INTERVAL 10 MINUTE, "timestamp") - to_minutes(10 * back) AS period_start,
       count(*) AS total_requests, count(*) FILTER (status_code >= 400) AS error_count,
       100 * error_count / total_requests AS error_rate
FROM {{logs}}, range(6) AS steps(back)
WHERE period_start + INTERVAL 70 MINUTE <= (SELECT max("timestamp") FROM {{logs}})
GROUP BY 1, 2
HAVING total_requests >= 10 AND 10 * error_count > 3 * total_requests
