-- uses: feed_lines as checked_lines, counted_lines
SELECT topic, slot, hour, domain, answer_ip, user_type, province, count(*) AS cnt
FROM counted_lines GROUP BY ALL
