SELECT "timestamp"::DATE AS log_date, count(*) FILTER (NOT added) AS rows_before,
       count(*) FILTER (added) AS rows_added, count(*) AS rows_after
FROM (
  SELECT *, false AS added FROM {{logs}}
  UNION ALL
  SELECT *, true FROM (SELECT * FROM {{records}} EXCEPT ALL SELECT * FROM {{logs}})
)
GROUP BY 1
