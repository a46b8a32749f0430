-- uses: dated_lines
SELECT hour, slot, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot_start, count(*) AS line_count
FROM dated_lines GROUP BY ALL
