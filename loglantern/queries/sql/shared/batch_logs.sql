-- The log rows of the current, well-formed batches.
SELECT bucket, batch_id, {{parsed_stamp}} AS "timestamp",
       item ->> 'endpoint' AS endpoint, item ->> 'method' AS method,
       TRY_CAST(item ->> 'status_code' AS BIGINT) AS status_code,
       TRY_CAST(item ->> 'response_time_ms' AS BIGINT) AS response_time_ms,
       item ->> 'client_ip' AS client_ip, item ->> 'request_id' AS request_id
FROM (
  SELECT *, item ->> 'timestamp' AS stamp
  FROM (SELECT bucket, batch_id, unnest(items) AS item FROM {{batches}})
)
