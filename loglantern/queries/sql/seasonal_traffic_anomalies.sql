WITH hours AS (
  SELECT day + to_hours(h) AS hour_start, h, isodow(day) >= 6 AS weekend,
         count(*) FILTER (logged = h) AS request_count
  FROM (SELECT "timestamp"::DATE AS day, hour("timestamp") AS logged FROM {{logs}}), range(24) AS r(h)
  WHERE day IS NOT NULL
  GROUP BY day, h
), judged AS (
  SELECT *, median(abs(request_count - usual)) OVER (PARTITION BY h, weekend) AS spread
  FROM (SELECT *, median(request_count) OVER (PARTITION BY h, weekend) AS usual FROM hours)
)
SELECT hour_start, request_count, usual, spread,
       CASE WHEN request_count - usual > 5 * greatest(spread, 1) THEN 'SPIKE'
            WHEN usual - request_count > 5 * greatest(spread, 1) THEN 'DROP'
            ELSE 'NORMAL' END AS verdict
FROM judged
