SELECT log_date, status_code, n AS count,
       ((20000 * n + total) // (2 * total)) / 100::DOUBLE AS percentage
FROM (
  SELECT "timestamp"::DATE AS log_date, status_code, count(*) AS n,
         sum(n) OVER (PARTITION BY log_date) AS total
  FROM {{messages}}
  GROUP BY 1, 2
)
