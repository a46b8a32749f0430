-- uses: site_lookups
SELECT window_start,
  row_number() OVER (PARTITION BY window_start ORDER BY lookups DESC, site)::INTEGER AS place,
  site, lookups
FROM (
  SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(5 * back) AS window_start, site,
    count(*) AS lookups
  FROM site_lookups, range(12) steps(back) GROUP BY ALL
) QUALIFY place <= 5
