-- The delivered records with parsed timestamps.
SELECT {{parsed_stamp}} AS "timestamp", * EXCLUDE (stamp)
FROM (SELECT "timestamp" AS stamp, * EXCLUDE ("timestamp") FROM log_records)
