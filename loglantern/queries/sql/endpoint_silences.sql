WITH requests AS (
  SELECT endpoint, "timestamp" AS silent_from,
         lead("timestamp") OVER (PARTITION BY endpoint ORDER BY "timestamp") AS resumed,
         coalesce(resumed, max("timestamp") OVER ()) AS silent_until,
         200 * count(*) OVER (PARTITION BY endpoint) >= count(*) OVER () AS busy
  FROM {{logs}}
  WHERE "timestamp" IS NOT NULL AND endpoint IS NOT NULL
)
SELECT endpoint, silent_from, silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       resumed IS NULL AS ongoing
FROM requests
WHERE busy AND silent_until > silent_from + INTERVAL 60 MINUTE
