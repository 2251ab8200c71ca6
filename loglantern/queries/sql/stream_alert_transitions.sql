SELECT endpoint, rule, hour_start, CASE WHEN broken THEN 'FIRING' ELSE 'RESOLVED' END AS state
FROM {{hourly_verdicts}}
WHERE closed
QUALIFY broken <> lag(broken, 1, false) OVER (PARTITION BY endpoint, rule ORDER BY hour_start)
