-- uses: checked_lines
SELECT topic, partition_id, msg_offset, fields, reject_reason IS NULL AS is_valid, reject_reason
FROM checked_lines
