-- uses: counted_lines
SELECT topic, partition_id, msg_offset, slot, hour, domain, answer_ip, user_type, province
FROM counted_lines
