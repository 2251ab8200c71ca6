SELECT hour_start, count(*) FILTER (NOT late) AS on_time_requests,
       count(*) FILTER (NOT late AND status_code >= 400) AS on_time_errors,
       count(*) FILTER (late) AS late_requests,
       count(*) FILTER (late AND status_code >= 400) AS late_errors
FROM (
  SELECT status_code, date_trunc('hour', "timestamp") AS hour_start,
         received_at >= hour_start + INTERVAL 70 MINUTE AS late
  FROM {{messages}}
  WHERE "timestamp" IS NOT NULL
)
GROUP BY hour_start
