SELECT count(*) AS total_requests,
       sum(CASE WHEN status_code >= 400 THEN 1 ELSE 0 END)::BIGINT AS total_errors,
       CASE WHEN count(*) > 0 THEN {{report_rate}} END AS error_rate_pct
FROM api_logs
