-- uses: warehouse_day_load, answered_counters, usable_ranges
WITH homes AS (
  SELECT answer_ip, list(location_code::VARCHAR) FILTER (location_code IS NOT NULL) AS provinces
  FROM (SELECT DISTINCT answer_ip, server FROM answered_counters)
  LEFT JOIN usable_ranges ON server BETWEEN int_startip AND int_endip GROUP BY ALL
), sums AS (
  SELECT day, province, user_type,
    CASE WHEN homes.answer_ip IS NULL THEN 'no_address'
         WHEN list_contains(provinces, province) THEN 'same_province'
         WHEN len(provinces) > 0 THEN 'other_province' ELSE 'outside' END AS locality,
    sum(cnt)::BIGINT AS lookups
  FROM warehouse_day_load w LEFT JOIN homes ON homes.answer_ip = w.answer_ip GROUP BY ALL
)
SELECT *, lookups / nullif(sum(lookups) OVER (PARTITION BY day, province, user_type), 0) AS share
FROM sums
