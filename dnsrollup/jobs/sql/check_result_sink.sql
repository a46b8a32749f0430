-- uses: checked_lines
SELECT topic, partition_id, msg_offset,
  CASE WHEN reject_reason IS NULL THEN 'correct' ELSE 'error' END AS verdict,
  reject_reason, log_line
FROM checked_lines
