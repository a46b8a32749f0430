-- uses: checked_lines
SELECT topic, partition_id, msg_offset, log_line, fields FROM checked_lines
