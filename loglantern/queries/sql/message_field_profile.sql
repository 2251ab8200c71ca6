SELECT field_name, kind AS json_type, count(*) AS message_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       CASE WHEN field_name IN ('status_code', 'response_time_ms') THEN kind IN ('integer', 'null')
            WHEN field_name IN ('timestamp', 'endpoint', 'method', 'client_ip', 'request_id')
            THEN kind IN ('string', 'null')
            ELSE false END AS expected
FROM (
  SELECT received_at, field.key AS field_name,
         CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
              WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
              ELSE lower(field.type) END AS kind
  FROM (SELECT * FROM {{message_items}} WHERE json_type(item) = 'OBJECT'), json_each(item) AS field
  QUALIFY row_number() OVER (
    PARTITION BY msg_partition, msg_offset, field.key ORDER BY field.id DESC) = 1
)
GROUP BY field_name, kind
