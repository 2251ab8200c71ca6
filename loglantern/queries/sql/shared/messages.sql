-- Each well-typed message once, as a log row with its place and batch id.
SELECT *, strftime(coalesce("timestamp", received_at), '%Y-%m-%d-%H-00') AS batch_id
FROM (
  SELECT msg_partition, msg_offset, received_at, {{parsed_stamp}} AS "timestamp",
         item ->> 'endpoint' AS endpoint, item ->> 'method' AS method,
         TRY_CAST(item ->> 'status_code' AS BIGINT) AS status_code,
         TRY_CAST(item ->> 'response_time_ms' AS BIGINT) AS response_time_ms,
         item ->> 'client_ip' AS client_ip, item ->> 'request_id' AS request_id
  FROM (SELECT *, item ->> 'timestamp' AS stamp FROM {{message_items}} WHERE {{is_record}})
)
