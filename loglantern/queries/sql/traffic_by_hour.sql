SELECT hour("timestamp")::INTEGER AS hour, count(*) AS request_count,
       {{report_mean}} AS avg_response_time_ms
FROM {{logs}}
GROUP BY 1
ORDER BY 1 NULLS FIRST
