SELECT b.bucket, b.batch_id,
       CASE WHEN s.bucket IS NULL THEN 'NO_SNAPSHOT' ELSE 'OUTDATED' END AS reason,
       b.last_modified AS batch_modified, s.last_modified AS snapshot_modified
FROM {{raw_versions}} AS b
LEFT JOIN {{snapshot_versions}} AS s
  ON s.is_current AND s.bucket = b.bucket AND s.batch_id = b.batch_id
WHERE b.is_current AND b.batch_id IS NOT NULL
  AND (s.bucket IS NULL OR b.last_modified > s.last_modified)
