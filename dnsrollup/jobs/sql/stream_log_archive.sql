SELECT DISTINCT topic, partition_id, msg_offset, arrived_at, msg_key, log_line,
  strftime(arrived_at, '%Y%m%d') AS arrival_day
FROM dns_messages
