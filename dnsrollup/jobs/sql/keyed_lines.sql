-- uses: counted_lines
SELECT *, hour[:8] AS day,
  concat_ws('|', slot, hour, domain, 'NULL', '3', answer_ip, user_type, province) AS result_key,
  md5(result_key)[:8] || '|' || result_key AS row_key
FROM counted_lines
