WITH daily AS (
  SELECT "timestamp"::DATE AS log_date, route, count(*) AS requests,
         count(*) FILTER (status_code >= 400) AS errors
  FROM {{routed_logs}}
  WHERE "timestamp" IS NOT NULL
  GROUP BY log_date, route
), compared AS (
  SELECT coalesce(b.log_date, a.log_date + 1) AS log_date, coalesce(b.route, a.route) AS route,
         coalesce(a.requests, 0) AS n0, coalesce(b.requests, 0) AS n1,
         coalesce(a.errors, 0)::DOUBLE AS e0, coalesce(b.errors, 0)::DOUBLE AS e1
  FROM daily AS a
  FULL JOIN daily AS b ON b.log_date = a.log_date + 1 AND b.route IS NOT DISTINCT FROM a.route
), shares AS (
  SELECT *, e0 * 100 / nullif(n0, 0) AS r0, e1 * 100 / nullif(n1, 0) AS r1,
         n0 / sum(n0) OVER day AS w0, n1 / sum(n1) OVER day AS w1,
         sum(e0) OVER day * 100 / sum(n0) OVER day AS whole0,
         sum(e1) OVER day * 100 / sum(n1) OVER day AS whole1
  FROM compared
  WINDOW day AS (PARTITION BY log_date)
  QUALIFY sum(n0) OVER day > 0 AND sum(n1) OVER day > 0
)
SELECT log_date, route, n0 AS previous_requests, n1 AS total_requests,
       r0 AS previous_error_rate, r1 AS error_rate,
       (coalesce(r1, r0) - coalesce(r0, r1)) * (w0 + w1) / 2 AS rate_effect,
       (w1 - w0) * ((coalesce(r0, r1) + coalesce(r1, r0)) - (whole0 + whole1)) / 2 AS mix_effect
FROM shares
