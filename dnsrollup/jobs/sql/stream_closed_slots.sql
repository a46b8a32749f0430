-- uses: counted_lines
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS slot_start, province, user_type, domain,
  count(*) AS cnt
FROM counted_lines WHERE arrived_at < slot_start + INTERVAL 15 MINUTE GROUP BY ALL
