-- uses: located_lines
WITH new_winners AS (
  SELECT province, ip_number, user_type AS edited_type
  FROM (SELECT DISTINCT province, ip_number FROM located_lines)
  JOIN ip_ranges_edited ON province = location_code::VARCHAR
  WHERE ip_number BETWEEN int_startip AND int_endip AND user_type IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY province, ip_number
    ORDER BY int_endip::HUGEINT - int_startip, int_startip, user_type) = 1
), typed AS (
  SELECT slot, hour, domain, answer_ip, province,
    coalesce(user_type, '-1') AS old_type, coalesce(edited_type, '-1') AS new_type
  FROM located_lines LEFT JOIN new_winners USING (province, ip_number)
  WHERE domain IS NOT NULL
)
SELECT *,
  CASE WHEN new_type = '-1' THEN 'lost' WHEN old_type = '-1' THEN 'gained'
       ELSE 'moved' END AS effect,
  count(*) AS cnt
FROM typed WHERE old_type != new_type GROUP BY ALL
