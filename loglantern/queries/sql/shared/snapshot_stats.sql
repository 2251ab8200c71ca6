-- The elements of the current, readable snapshots.
SELECT * EXCLUDE (item), item ->> 'endpoint' AS endpoint,
       (item ->> 'total_requests')::BIGINT AS total_requests,
       (item ->> 'error_count')::BIGINT AS error_count,
       (item ->> 'error_rate')::DOUBLE AS error_rate,
       (item ->> 'avg_response_time_ms')::DOUBLE AS avg_response_time_ms
FROM (SELECT * EXCLUDE (items), unnest(items) AS item FROM {{snapshots}})
