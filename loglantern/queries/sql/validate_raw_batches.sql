SELECT version_id, bucket, object_key,
       CASE WHEN batch_id IS NULL THEN 'NOT_A_BATCH'
            WHEN NOT is_current THEN 'SUPERSEDED'
            WHEN items IS NULL THEN 'MALFORMED'
            WHEN bad > 0 THEN 'BAD_RECORDS'
            WHEN len(items) = 0 THEN 'EMPTY'
            ELSE 'OK' END AS verdict,
       len(items) AS record_count, bad AS bad_record_count
FROM (
  SELECT *, len(list_filter(items, lambda item: NOT {{is_record}})) AS bad
  FROM (SELECT *, {{body_items}} AS items FROM {{raw_versions}})
)
