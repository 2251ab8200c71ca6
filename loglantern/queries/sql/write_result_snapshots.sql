SELECT bucket, batch_id, items IS NOT NULL AS saved, len(items) AS element_count,
       CASE WHEN saved THEN coalesce(requests, 0) END AS total_requests,
       CASE WHEN saved THEN coalesce(errors, 0) END AS error_count
FROM {{snapshots}}
LEFT JOIN (
  SELECT bucket, batch_id, sum(total_requests)::BIGINT AS requests,
         sum(error_count)::BIGINT AS errors
  FROM {{snapshot_stats}} GROUP BY ALL
) USING (bucket, batch_id)
