-- uses: decoded_counters
SELECT row_key, day, slot_start, pieces[4] AS domain, pieces[7] AS answer_ip,
  pieces[8] AS user_type, pieces[9] AS province, cnt
FROM decoded_counters WHERE has_shape AND has_salt AND slot_start IS NOT NULL AND cnt IS NOT NULL
