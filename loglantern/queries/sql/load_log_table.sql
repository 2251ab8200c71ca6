SELECT "timestamp"::DATE AS log_date, count(*) AS request_count,
       count(*) FILTER (status_code >= 400) AS error_count,
       count(DISTINCT (bucket, batch_id)) AS batch_count,
       min("timestamp") AS first_request, max("timestamp") AS last_request
FROM {{batch_logs}}
GROUP BY 1
