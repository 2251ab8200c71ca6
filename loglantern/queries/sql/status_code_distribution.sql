SELECT status_code, n AS count, ((20000 * n + total) // (2 * total)) / 100::DOUBLE AS percentage
FROM (SELECT status_code, count(*) AS n, sum(n) OVER () AS total FROM api_logs GROUP BY status_code)
ORDER BY status_code NULLS FIRST
