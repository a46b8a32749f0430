SELECT topic, partition_id, lag(msg_offset) OVER w + 1 AS from_offset, msg_offset AS until_offset,
  until_offset - from_offset AS missing,
  lag(arrived_at) OVER w AS arrived_before, arrived_at AS arrived_after
FROM (SELECT DISTINCT topic, partition_id, msg_offset, arrived_at FROM dns_messages)
WINDOW w AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
QUALIFY missing > 0
