-- uses: province_ranges, located_lines
SELECT province, int_startip, int_endip, user_type, count(ip_number) AS line_count,
  count(DISTINCT ip_number) AS active_addresses,
  active_addresses / (int_endip::HUGEINT - int_startip + 1) AS utilization
FROM (SELECT DISTINCT * FROM province_ranges)
LEFT JOIN located_lines USING (province, int_startip, int_endip, user_type)
GROUP BY province, int_startip, int_endip, user_type
