SELECT * EXCLUDE (latest), date_diff('hour', newest_batch, latest) AS batch_age_hours,
       date_diff('hour', newest_snapshot, latest) AS snapshot_age_hours,
       CASE WHEN coalesce(batch_age_hours > 2, true) THEN 'NOT_LANDING'
            WHEN coalesce(snapshot_age_hours > 2, true) THEN 'NOT_PROCESSING'
            ELSE 'CURRENT' END AS status
FROM (
  SELECT bucket, max(stamp) FILTER (is_raw) AS newest_batch,
         max(stamp) FILTER (NOT is_raw) AS newest_snapshot, max(max(stamp)) OVER () AS latest
  FROM (
    SELECT bucket, strptime(batch_id, '%Y-%m-%d-%H-%M') AS stamp, true AS is_raw
    FROM {{raw_versions}}
    UNION ALL
    SELECT bucket, strptime(batch_id, '%Y-%m-%d-%H-%M'), false FROM {{snapshot_versions}}
  )
  GROUP BY bucket
)
