SELECT "timestamp"::DATE AS log_date, count(*) FILTER (NOT expired) AS rows_kept,
       count(DISTINCT (hour("timestamp"), endpoint)) FILTER (expired) AS summary_rows,
       count(*) FILTER (expired) AS requests_summarised,
       count(*) FILTER (expired AND status_code >= 400) AS errors_summarised
FROM (
  SELECT *, coalesce(max("timestamp"::DATE) OVER () - "timestamp"::DATE >= 14, false) AS expired
  FROM {{logs}}
)
GROUP BY 1
