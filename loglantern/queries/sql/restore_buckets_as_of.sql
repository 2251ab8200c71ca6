WITH versions AS (
  SELECT *, last_modified <= max(last_modified) OVER () - INTERVAL 1 HOUR AS existed
  FROM (FROM {{raw_versions}} UNION ALL FROM {{snapshot_versions}})
), objects AS (
  SELECT bucket, object_key, max(version_id) AS greatest_id,
         max(version_id) FILTER (existed) AS restored_id,
         arg_max(body, version_id) FILTER (existed) AS restored
  FROM versions WHERE batch_id IS NOT NULL GROUP BY ALL
)
SELECT bucket, object_key,
       CASE WHEN restored_id IS NULL THEN 'ABSENT'
            WHEN restored_id < greatest_id THEN 'ROLLED_BACK' ELSE 'CURRENT' END AS outcome,
       restored_id AS version_id, strlen(restored) AS size_bytes, sha256(restored) AS sha256
FROM objects
