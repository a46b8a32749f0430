-- uses: decoded_counters, salted_row_keys
SELECT row_key, s.cnt AS stored_cnt, coalesce(a.cnt, 0) AS added_cnt,
  coalesce(s.cnt, 0) + coalesce(a.cnt, 0) AS cnt, coalesce(a.day, s.day_text) AS day,
  CASE WHEN s.cnt IS NULL THEN 'inserted' WHEN a.cnt IS NULL THEN 'untouched'
       ELSE 'updated' END AS outcome
FROM (SELECT * FROM decoded_counters WHERE cnt IS NOT NULL) s
FULL JOIN salted_row_keys a USING (row_key)
