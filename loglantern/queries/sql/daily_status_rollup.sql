SELECT (3 - bit_count(grouping(log_date, endpoint, method)))::INTEGER AS level,
       log_date, endpoint, method, count(*) AS total_requests,
       count(*) FILTER (status_code BETWEEN 200 AND 299) AS status_2xx,
       count(*) FILTER (status_code BETWEEN 300 AND 399) AS status_3xx,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS status_4xx,
       count(*) FILTER (status_code BETWEEN 500 AND 599) AS status_5xx,
       count(*) FILTER (coalesce(status_code NOT BETWEEN 200 AND 599, true)) AS status_other,
       avg(response_time_ms) AS avg_response_time_ms
FROM (SELECT *, "timestamp"::DATE AS log_date FROM {{logs}})
GROUP BY ROLLUP (log_date, endpoint, method)
HAVING count(*) > 0
