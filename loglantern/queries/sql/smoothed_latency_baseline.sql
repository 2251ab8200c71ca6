WITH RECURSIVE hours AS MATERIALIZED (
  SELECT endpoint, date_trunc('hour', "timestamp") AS hour_start, avg(response_time_ms) AS avg_ms,
         row_number() OVER (PARTITION BY endpoint ORDER BY hour_start) AS step
  FROM {{logs}}
  WHERE "timestamp" IS NOT NULL AND response_time_ms > 0
  GROUP BY 1, 2
), smoothed AS (
  SELECT *, avg_ms AS baseline_ms FROM hours WHERE step = 1
  UNION ALL
  SELECT h.*, 0.75 * s.baseline_ms + 0.25 * least(s.avg_ms, 2 * s.baseline_ms)
  FROM smoothed AS s
  JOIN hours AS h ON h.endpoint IS NOT DISTINCT FROM s.endpoint AND h.step = s.step + 1
)
SELECT endpoint, hour_start, avg_ms, baseline_ms, avg_ms / baseline_ms AS ratio FROM smoothed
