-- uses: usable_ranges
SELECT DISTINCT location_code,
  a.int_startip AS a_start, a.int_endip AS a_end, a.user_type AS a_type,
  b.int_startip AS b_start, b.int_endip AS b_end, b.user_type AS b_type,
  TRY_CAST(least(a_end, b_end)::HUGEINT - greatest(a_start, b_start) + 1 AS BIGINT)
    AS shared_addresses,
  CASE WHEN a_start = b_start AND a_end = b_end THEN 'same'
       WHEN a_start <= b_start AND b_end <= a_end OR b_start <= a_start AND a_end <= b_end
       THEN 'nested' ELSE 'partial' END AS relation
FROM usable_ranges a JOIN usable_ranges b USING (location_code)
WHERE a_type != b_type AND a_start <= b_end AND b_start <= a_end
  AND (a_start, a_end, a_type) < (b_start, b_end, b_type)
