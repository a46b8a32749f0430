-- uses: checked_lines
SELECT topic, hour_start, sum(n)::BIGINT AS line_count,
  sum(n) FILTER (reject_reason IS NOT NULL)::BIGINT AS rejected,
  rejected / line_count AS reject_rate,
  first(reject_reason ORDER BY reject_reason IS NULL, n DESC, reject_reason) AS main_reason
FROM (
  SELECT topic, date_trunc('hour', arrived_at) AS hour_start, reject_reason, count(*) AS n
  FROM checked_lines GROUP BY ALL
) GROUP BY topic, hour_start HAVING line_count >= 10 AND 4 * rejected > line_count
