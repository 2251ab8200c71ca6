-- The current snapshots; `items` is null for an unreadable one.
SELECT bucket, batch_id,
       batch_id = max(batch_id) OVER (PARTITION BY bucket) AS is_newest,
       batch_id = max(batch_id) OVER (PARTITION BY bucket, batch_id[:13]) AS is_last_of_hour,
       CASE WHEN len(list_filter(items, lambda item: NOT {{is_statistics}})) = 0 THEN items END
         AS items
FROM (SELECT *, {{body_items}} AS items FROM {{snapshot_versions}} WHERE is_current)
WHERE batch_id IS NOT NULL
