SELECT topic, partition_id, floor(epoch(arrived_at) / batch_seconds)::BIGINT AS batch_id,
  min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
  count(DISTINCT msg_offset) AS messages, count(*) - count(DISTINCT msg_offset) AS repeats
FROM dns_messages JOIN job_settings USING (topic) WHERE batch_seconds >= 1 GROUP BY ALL
