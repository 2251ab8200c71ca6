SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS message_count, (sum(copies) - count(*))::BIGINT AS redelivered_rows,
       count(*) FILTER (gap > 0) AS gap_count, coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
       coalesce(max(gap), 0) AS largest_gap
FROM (
  SELECT msg_partition, msg_offset, count(*) AS copies,
         msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS gap
  FROM log_messages
  GROUP BY msg_partition, msg_offset
)
GROUP BY msg_partition
