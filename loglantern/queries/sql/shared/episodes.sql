-- The unbroken runs of hours in which an endpoint broke the same rule.
SELECT endpoint, rule, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS hours, sum(total_requests)::BIGINT AS total_requests,
       sum(error_count)::BIGINT AS error_count
FROM (
  SELECT *, hour_start - to_hours(row_number() OVER (
              PARTITION BY endpoint, rule ORDER BY hour_start)) AS run
  FROM {{hourly_verdicts}}
  WHERE broken
)
GROUP BY endpoint, rule, run
