-- Each message once, with its payload as the JSON value `item`, or null.
SELECT msg_partition, msg_offset, make_timestamp(epoch_us(received_at)) AS received_at,
       CASE WHEN json_valid(payload_text) THEN payload_text::JSON END AS item
FROM (SELECT DISTINCT * EXCLUDE (payload), try(decode(payload)) AS payload_text FROM log_messages)
