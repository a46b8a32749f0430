-- uses: feed_lines as checked_lines, resume_from_offsets, decoded_counters
SELECT row_key, coalesce(s.cnt, 0) + coalesce(a.cnt, 0) AS cnt, coalesce(a.day, s.day_text) AS day
FROM (SELECT * FROM decoded_counters WHERE cnt IS NOT NULL) s
FULL JOIN resume_from_offsets a USING (row_key)
