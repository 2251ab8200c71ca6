SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS message_count,
       count(*) FILTER (lag_us < 0) AS early_count, count(*) FILTER (lag_us > 600000000) AS late_count,
       list(lag_us ORDER BY lag_us)[(count(*) + 1) // 2] AS median_lag_us,
       list(lag_us ORDER BY lag_us)[(99 * count(*) + 99) // 100] AS p99_lag_us,
       max(lag_us) AS max_lag_us
FROM (SELECT received_at, epoch_us(received_at) - epoch_us("timestamp") AS lag_us FROM {{messages}})
WHERE lag_us IS NOT NULL
GROUP BY 1
