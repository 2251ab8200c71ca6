SELECT bucket, batch_id, max(version_id) AS version_id, count(*) AS version_count,
       arg_max(last_modified, version_id) AS last_modified,
       arg_max(strlen(body), version_id) AS size_bytes,
       row_number() OVER (PARTITION BY bucket ORDER BY batch_id DESC)::INTEGER AS recency
FROM {{snapshot_versions}}
WHERE batch_id IS NOT NULL
GROUP BY bucket, batch_id
ORDER BY bucket, recency
