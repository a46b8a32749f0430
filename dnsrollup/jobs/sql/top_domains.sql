-- uses: warehouse_day_load
SELECT day, province, user_type,
  row_number() OVER (w ORDER BY lookups DESC, domain)::INTEGER AS place,
  domain, lookups, lookups / nullif(sum(lookups) OVER w, 0) AS share
FROM (
  SELECT day, province, user_type, domain, sum(cnt)::BIGINT AS lookups
  FROM warehouse_day_load GROUP BY ALL
)
WINDOW w AS (PARTITION BY day, province, user_type)
QUALIFY place <= 10
