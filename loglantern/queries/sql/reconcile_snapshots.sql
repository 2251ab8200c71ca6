WITH stored AS (
  SELECT *, count(*) OVER listed AS listings
  FROM {{snapshot_stats}} SEMI JOIN {{batches}} USING (bucket, batch_id)
  WINDOW listed AS (PARTITION BY bucket, batch_id, endpoint)
  QUALIFY row_number() OVER (
    listed ORDER BY total_requests DESC NULLS LAST, error_count DESC NULLS LAST) = 1
), recomputed AS (
  FROM {{batch_stats}}
  SEMI JOIN (FROM {{snapshots}} WHERE items IS NOT NULL) USING (bucket, batch_id)
)
SELECT coalesce(s.bucket, r.bucket) AS bucket, coalesce(s.batch_id, r.batch_id) AS batch_id,
       coalesce(s.endpoint, r.endpoint) AS endpoint,
       CASE WHEN s.bucket IS NULL THEN 'MISSING' WHEN r.bucket IS NULL THEN 'EXTRA'
            WHEN listings > 1 THEN 'REPEATED'
            WHEN (s.total_requests, s.error_count, s.error_rate, s.avg_response_time_ms)
                 IS DISTINCT FROM
                 (r.total_requests, r.error_count, r.error_rate, r.avg_response_time_ms)
            THEN 'DIFFERENT' END AS finding,
       s.total_requests AS stored_requests, r.total_requests,
       s.error_count AS stored_errors, r.error_count
FROM stored AS s
FULL JOIN recomputed AS r
  ON s.bucket = r.bucket AND s.batch_id = r.batch_id AND s.endpoint IS NOT DISTINCT FROM r.endpoint
WHERE finding IS NOT NULL
