-- uses: checked_lines
SELECT topic, partition_id, msg_offset,
  fields[1] AS src_ip, fields[2] AS raw_domain, fields[3] AS log_time, fields[4] AS answers
FROM checked_lines WHERE reject_reason IS NULL
