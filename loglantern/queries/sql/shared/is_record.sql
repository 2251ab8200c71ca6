-- Whether the JSON value `item` is a well-typed log record.
coalesce(json_type(item) = 'OBJECT', false)
AND list_has_all(['VARCHAR', 'NULL'], json_type(
  item, ['timestamp', 'endpoint', 'method', 'client_ip', 'request_id']))
AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(
  item, ['status_code', 'response_time_ms']))
AND (TRY_CAST(item ->> 'status_code' AS BIGINT) IS NULL) = ((item ->> 'status_code') IS NULL)
AND (TRY_CAST(item ->> 'response_time_ms' AS BIGINT) IS NULL)
    = ((item ->> 'response_time_ms') IS NULL)
