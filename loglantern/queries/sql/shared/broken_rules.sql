-- The rules that a row of statistics breaks, as a lateral subquery.
SELECT 'HIGH_ERROR_RATE' AS rule, error_rate AS value, 30::DOUBLE AS threshold,
       concat('HIGH ERROR RATE: ', coalesce(endpoint, 'None'), ' has ', error_rate, '% error rate')
         AS message
WHERE error_rate > 30
UNION ALL
SELECT 'SLOW_ENDPOINT', avg_response_time_ms, 500,
       concat('SLOW ENDPOINT: ', coalesce(endpoint, 'None'), ' avg response ',
              avg_response_time_ms, 'ms')
WHERE avg_response_time_ms > 500
