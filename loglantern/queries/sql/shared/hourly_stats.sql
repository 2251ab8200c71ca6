-- Statistics per hour and endpoint of the log table. The hour is `closed` for a stream.
SELECT date_trunc('hour', "timestamp") AS hour_start,
       strftime(hour_start, '%Y-%m-%d-%H-00') AS batch_id, endpoint,
       count(*) AS total_requests, count(*) FILTER (status_code >= 400) AS error_count,
       {{snapshot_rate}} AS error_rate, {{snapshot_mean}} AS avg_response_time_ms,
       20000 * error_count > 6001 * total_requests AS too_many_errors,
       coalesce(200 * sum(response_time_ms) > 100001 * count(response_time_ms), false) AS too_slow,
       hour_start + INTERVAL 70 MINUTE <= (SELECT max("timestamp") FROM {{logs}}) AS closed
FROM {{logs}}
WHERE "timestamp" IS NOT NULL
GROUP BY hour_start, endpoint
