-- uses: checked_lines, located_lines
WITH outcomes AS (
  SELECT topic, arrived_at, reject_reason AS outcome FROM checked_lines WHERE outcome IS NOT NULL
  UNION ALL
  SELECT topic, arrived_at,
    CASE WHEN domain IS NULL THEN 'invalid_domain'
         WHEN coalesce(user_type, '-1') = '-1' THEN 'unmatched_ip' ELSE 'counted' END
  FROM located_lines
), counts AS (
  SELECT topic, strftime(arrived_at, '%Y%m%d') AS arrival_day, outcome, count(*) AS line_count
  FROM outcomes GROUP BY ALL
)
SELECT *, line_count / sum(line_count) OVER (PARTITION BY topic, arrival_day) AS share FROM counts
