-- uses: warehouse_day_load
WITH grid AS (
  SELECT province, day, slot, strptime(day, '%Y%m%d') + to_minutes(5 * slot) AS slot_start
  FROM (SELECT DISTINCT province, day FROM warehouse_day_load), range(288) slots(slot)
), loads AS (
  SELECT province, day, slot, slot_start, coalesce(sum(cnt), 0)::BIGINT AS slot_load
  FROM grid LEFT JOIN warehouse_day_load USING (province, day, slot_start) GROUP BY ALL
), hours AS (
  SELECT *, CASE WHEN slot <= 276 THEN sum(slot_load) OVER (
    PARTITION BY province, day ORDER BY slot ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING
  ) END::BIGINT AS hour_load
  FROM loads
)
SELECT province, day, sum(slot_load)::BIGINT AS lookups, max(slot_load) AS peak_load,
  first(slot_start ORDER BY slot_load DESC, slot) AS peak_start,
  list(slot_load ORDER BY slot_load)[274] AS p95_load, max(hour_load) AS busy_hour_load,
  first(slot_start ORDER BY hour_load DESC NULLS LAST, slot) AS busy_hour_start
FROM hours GROUP BY ALL
