-- uses: warehouse_day_load, domain_sites
WITH ranked AS (
  SELECT day, site, sum(cnt)::BIGINT AS lookups,
    row_number() OVER (PARTITION BY day ORDER BY sum(cnt) DESC, site) AS place
  FROM warehouse_day_load JOIN domain_sites USING (domain) GROUP BY day, site
)
SELECT t.day, t.site, t.place, t.lookups, y.place AS previous_place, y.lookups AS previous_lookups,
  y.place - t.place AS climb
FROM ranked t LEFT JOIN ranked y
  ON y.site = t.site AND strptime(y.day, '%Y%m%d') + INTERVAL 1 DAY = strptime(t.day, '%Y%m%d')
WHERE t.place <= 100
