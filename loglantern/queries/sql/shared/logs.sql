-- The log table with timestamps as plain UTC, whatever the connection's time zone.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp")
FROM api_logs
