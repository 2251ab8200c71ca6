SELECT msg_partition, msg_offset, "timestamp", endpoint, method, status_code, response_time_ms
FROM {{messages}}
WHERE response_time_ms > 500
