-- uses: located_lines
SELECT topic, partition_id, msg_offset, fields[1] AS src_ip, ip_number, province, user_type
FROM located_lines
