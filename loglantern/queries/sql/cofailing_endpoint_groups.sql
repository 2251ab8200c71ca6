WITH RECURSIVE bad AS (
  SELECT endpoint, date_trunc('hour', "timestamp") AS hour_start,
         count(*) OVER (PARTITION BY endpoint) AS bad_hours
  FROM {{logs}}
  WHERE "timestamp" IS NOT NULL AND endpoint IS NOT NULL
  GROUP BY 1, 2
  HAVING count(*) >= 5 AND 10 * count(*) FILTER (status_code >= 500) > 3 * count(*)
), links AS MATERIALIZED (
  SELECT a.endpoint, b.endpoint AS other
  FROM bad AS a JOIN bad AS b USING (hour_start)
  GROUP BY a.endpoint, b.endpoint, a.bad_hours, b.bad_hours
  HAVING count(*) >= 2 AND 4 * count(*) >= a.bad_hours + b.bad_hours - count(*)
), reached AS (
  SELECT endpoint, bad_hours, endpoint AS member FROM bad
  UNION
  SELECT r.endpoint, r.bad_hours, l.other FROM reached AS r JOIN links AS l ON l.endpoint = r.member
)
SELECT endpoint, bad_hours, min(member) AS group_id, count(*) AS group_size
FROM reached
GROUP BY endpoint, bad_hours
