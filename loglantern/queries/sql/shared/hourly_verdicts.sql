-- Each rule per hour and endpoint, and whether it is broken.
SELECT *, 'HIGH_ERROR_RATE' AS rule, too_many_errors AS broken FROM {{hourly_stats}}
UNION ALL
SELECT *, 'SLOW_ENDPOINT', too_slow FROM {{hourly_stats}}
