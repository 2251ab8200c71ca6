SELECT bucket, batch_id, object_key, version_id
FROM (SELECT DISTINCT bucket FROM snapshot_objects)
LEFT JOIN (
  FROM {{snapshot_versions}} WHERE is_current
  QUALIFY batch_id = max(batch_id) OVER (PARTITION BY bucket)
) USING (bucket)
