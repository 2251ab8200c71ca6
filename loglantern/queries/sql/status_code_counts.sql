SELECT status_code, count(*) AS count
FROM log_records
GROUP BY status_code
ORDER BY status_code NULLS FIRST
