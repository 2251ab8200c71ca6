SELECT msg_partition, msg_offset, batch_id IS NOT NULL AS accepted, batch_id, "timestamp",
       endpoint, method, status_code, response_time_ms, client_ip, request_id
FROM (SELECT DISTINCT msg_partition, msg_offset FROM log_messages)
LEFT JOIN {{messages}} USING (msg_partition, msg_offset)
