-- Whether the JSON value `item` is a well-typed element of a snapshot.
coalesce(json_type(item) = 'OBJECT', false)
AND list_has_all(['VARCHAR', 'NULL'], json_type(item, ['endpoint']))
AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(item, ['total_requests', 'error_count']))
AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(
  item, ['error_rate', 'avg_response_time_ms']))
