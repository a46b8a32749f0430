-- uses: user_type_range_join, province_ranges
WITH blocks AS (
  SELECT province, ip_number // 256 * 256 AS block_start, count(*) AS line_count,
    count(DISTINCT ip_number) AS clients
  FROM user_type_range_join WHERE province IS NOT NULL AND user_type IS NULL GROUP BY ALL
)
SELECT blocks.*,
  CASE WHEN user_type IS NOT NULL THEN TRY_CAST(greatest(
    0, int_startip::HUGEINT - (block_start + 255), block_start - int_endip::HUGEINT
  ) AS BIGINT) END AS nearest_distance,
  user_type AS nearest_user_type
FROM blocks LEFT JOIN province_ranges USING (province)
QUALIFY row_number() OVER (
  PARTITION BY province, block_start ORDER BY nearest_distance, user_type) = 1
