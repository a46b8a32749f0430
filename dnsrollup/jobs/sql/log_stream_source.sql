SELECT topic, partition_id, count(*) AS messages, count(*) - count(log_line) AS null_lines,
  coalesce(sum(strlen(log_line)), 0)::BIGINT AS line_bytes,
  min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset
FROM dns_messages GROUP BY ALL
