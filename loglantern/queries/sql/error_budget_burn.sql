SELECT *, 20 * month_failures / month_requests AS budget_used,
       20 * month_failures > month_requests AS exhausted
FROM (
  SELECT endpoint, "timestamp"::DATE AS log_date, count(*) AS requests,
         count(*) FILTER (status_code >= 500) AS failures,
         (sum(requests) OVER so_far)::BIGINT AS month_requests,
         (sum(failures) OVER so_far)::BIGINT AS month_failures
  FROM {{logs}}
  WHERE "timestamp" IS NOT NULL
  GROUP BY 1, 2
  WINDOW so_far AS (PARTITION BY endpoint, date_trunc('month', log_date) ORDER BY log_date)
)
