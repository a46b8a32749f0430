-- uses: keyed_lines, resume_positions
SELECT row_key, count(*) AS cnt, day
FROM keyed_lines JOIN resume_positions USING (topic, partition_id)
WHERE msg_offset >= start_offset GROUP BY ALL
