-- Every version in the raw zone; `batch_id` is null unless the key is that of a batch.
SELECT * EXCLUDE (stamp) REPLACE (make_timestamp(epoch_us(last_modified)) AS last_modified),
       CASE WHEN strftime(try_strptime(stamp, '%Y-%m-%d-%H-%M'), '%Y-%m-%d-%H-%M') = stamp
            THEN stamp END AS batch_id,
       version_id = max(version_id) OVER (PARTITION BY bucket, object_key) AS is_current
FROM (
  SELECT *, regexp_extract(object_key, '^raw/logs_(.{16})\.json$', 1) AS stamp FROM raw_objects
)
