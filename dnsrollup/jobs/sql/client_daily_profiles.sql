-- uses: site_lookups, user_type_range_join
WITH located AS (
  SELECT *, count(*) OVER (PARTITION BY day, province, client, site) AS site_total
  FROM site_lookups
  JOIN (SELECT DISTINCT topic, src_ip AS client, province, user_type FROM user_type_range_join)
    USING (topic, client)
  WHERE province IS NOT NULL
)
SELECT day, province, client, user_type, count(*) AS lookups, count(DISTINCT site) AS sites,
  count(DISTINCT time_bucket(INTERVAL 5 MINUTE, event_time)) AS active_slots,
  count(*) FILTER (len(addresses) = 0) AS unanswered,
  min(event_time) AS first_time, max(event_time) AS last_time,
  first(site ORDER BY site_total DESC, site) AS top_site
FROM located GROUP BY ALL
