WITH requests AS (
  SELECT epoch_us("timestamp")::HUGEINT AS start, start + 1000::HUGEINT * response_time_ms AS finish
  FROM api_logs
  WHERE "timestamp" IS NOT NULL AND response_time_ms > 0
), levels AS (
  SELECT make_timestamp(instant::BIGINT) AS start, in_flight::BIGINT AS in_flight
  FROM (
    SELECT *, sum(change) OVER (ORDER BY instant) AS in_flight
    FROM (SELECT start AS instant, 1 AS change FROM requests UNION ALL SELECT finish, -1 FROM requests)
  )
  WHERE change = 1
)
SELECT date_trunc('hour', start) AS hour_start, count(*) AS requests_started,
       max(in_flight) AS peak_in_flight, first(start ORDER BY in_flight DESC, start) AS peak_at
FROM levels
GROUP BY 1
