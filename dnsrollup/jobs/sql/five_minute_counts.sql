-- uses: counted_lines
SELECT slot, hour, domain, answer_ip, user_type, province, hour[:8] AS day, count(*) AS cnt
FROM counted_lines GROUP BY ALL
