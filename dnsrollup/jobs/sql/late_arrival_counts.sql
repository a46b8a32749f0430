-- uses: counted_lines
SELECT province, hour, slot, count(*) AS cnt,
  count(*) FILTER (arrival_slot > hour || slot) AS late_cnt,
  count(DISTINCT arrival_slot) AS arrival_slots, max(arrived_at) AS last_arrived_at
FROM (
  SELECT *, strftime(arrived_at, '%Y%m%d%H')
    || lpad((minute(arrived_at) // 5 + 1)::VARCHAR, 2, '0') AS arrival_slot
  FROM counted_lines
) GROUP BY ALL
