WITH daily AS (
  SELECT endpoint, "timestamp"::DATE AS day, count(*) AS n,
         count(*) FILTER (response_time_ms > 500) AS slow
  FROM {{logs}}
  WHERE "timestamp" IS NOT NULL AND response_time_ms IS NOT NULL
  GROUP BY 1, 2
), splits AS (
  SELECT endpoint, day, sum(n) OVER so_far - n AS n1, sum(slow) OVER so_far - slow AS slow1,
         sum(n) OVER rest AS n2, sum(slow) OVER rest AS slow2, slow2 * n1 - slow1 * n2 AS contrast
  FROM daily
  WINDOW so_far AS (PARTITION BY endpoint ORDER BY day),
         rest AS (PARTITION BY endpoint ORDER BY day DESC)
  QUALIFY n1 >= 50 AND n2 >= 50
)
SELECT endpoint, day AS shift_date, n1::BIGINT AS requests_before, n2::BIGINT AS requests_after,
       slow1 / n1 AS slow_share_before, slow2 / n2 AS slow_share_after
FROM splits AS s
WHERE contrast <> 0 AND NOT EXISTS (
  SELECT 1 FROM splits AS o
  WHERE o.endpoint IS NOT DISTINCT FROM s.endpoint
    AND (o.contrast * o.contrast * s.n1 * s.n2, s.day) > (s.contrast * s.contrast * o.n1 * o.n2, o.day)
)
