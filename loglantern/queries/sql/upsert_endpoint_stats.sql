SELECT * EXCLUDE (is_newest, is_last_of_hour), 'STORED' AS origin
FROM {{snapshot_stats}} ANTI JOIN {{batches}} USING (bucket, batch_id)
UNION ALL
SELECT *, 'RECOMPUTED' FROM {{batch_stats}}
