SELECT bucket, previous + INTERVAL 1 HOUR AS first_missed, covered - INTERVAL 1 HOUR AS last_missed,
       date_diff('hour', previous, covered) - 1 AS hours_missed
FROM (
  SELECT bucket, strptime(batch_id[:13], '%Y-%m-%d-%H') AS covered,
         lag(covered) OVER (PARTITION BY bucket ORDER BY covered) AS previous
  FROM {{raw_versions}}
  WHERE batch_id IS NOT NULL
)
WHERE covered > previous + INTERVAL 1 HOUR
