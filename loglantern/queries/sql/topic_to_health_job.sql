WITH hours AS (
  SELECT batch_id, sum(requests)::BIGINT AS total_requests, count(*) AS endpoint_count,
         count(*) FILTER (error_rate > 30) + count(*) FILTER (mean > 500) AS alert_count
  FROM (
    SELECT batch_id, count(*) AS requests, {{snapshot_rate}} AS error_rate,
           {{snapshot_mean}} AS mean
    FROM {{messages}} GROUP BY batch_id, endpoint
  ) GROUP BY batch_id
)
SELECT *, if(alert_count > 0, 'ALERT', 'HEALTHY') AS status,
       batch_id = max(batch_id) OVER () AS is_current
FROM hours
UNION ALL SELECT NULL, 0, 0, 0, 'NO_DATA', true WHERE NOT EXISTS (FROM hours)
