SELECT bucket, batch_id,
       CASE WHEN batch_id IS NULL THEN 'NO_DATA' WHEN items IS NULL THEN 'UNREADABLE'
            WHEN alerts > 0 THEN 'ALERT' ELSE 'HEALTHY' END AS status,
       coalesce(alerts, 0) AS alert_count
FROM (SELECT DISTINCT bucket FROM snapshot_objects)
LEFT JOIN (SELECT * FROM {{snapshots}} WHERE is_newest) USING (bucket)
LEFT JOIN (
  SELECT bucket, count(*) AS alerts FROM {{snapshot_stats}}, {{broken_rules}}
  WHERE is_newest GROUP BY bucket
) USING (bucket)
