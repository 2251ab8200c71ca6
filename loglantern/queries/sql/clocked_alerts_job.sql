WITH checks AS (
  SELECT unnest(generate_series(
    date_trunc('hour', min(received_at)) + INTERVAL 1 HOUR,
    date_trunc('hour', max(received_at)) + INTERVAL 2 HOUR, INTERVAL 1 HOUR)) AS checked_at
  FROM {{message_items}}
), stats AS (
  SELECT date_trunc('hour', received_at) + INTERVAL 1 HOUR AS checked_at, endpoint,
         count(*) AS requests, {{snapshot_rate}} AS error_rate,
         {{snapshot_mean}} AS avg_response_time_ms
  FROM {{messages}} GROUP BY checked_at, endpoint
)
SELECT checked_at, coalesce(requests, 0) AS checked_requests, endpoint, rule, value
FROM checks
LEFT JOIN (SELECT checked_at, sum(requests)::BIGINT AS requests FROM stats GROUP BY ALL)
  USING (checked_at)
LEFT JOIN (SELECT checked_at, endpoint, rule, value FROM stats, {{broken_rules}})
  USING (checked_at)
