-- uses: dated_lines, feed_provinces, province_ranges
-- The passing lines with their province and the range that wins their client.
WITH lines AS (
  SELECT * FROM dated_lines LEFT JOIN feed_provinces USING (topic)
), winners AS (
  SELECT *
  FROM (SELECT DISTINCT province, ip_number FROM lines) JOIN province_ranges USING (province)
  WHERE ip_number BETWEEN int_startip AND int_endip
  QUALIFY row_number() OVER (
    PARTITION BY province, ip_number
    ORDER BY int_endip::HUGEINT - int_startip, int_startip, user_type) = 1
)
SELECT * FROM lines LEFT JOIN winners USING (province, ip_number)
