-- uses: site_lookups, feed_provinces
WITH by_domain AS (
  SELECT day, province, client, domain, site,
    count(DISTINCT client) OVER (PARTITION BY day, province, domain) >= 5 AS keeps_domain
  FROM site_lookups JOIN feed_provinces USING (topic)
), by_site AS (
  SELECT *,
    count(DISTINCT client) OVER (PARTITION BY day, province, site, keeps_domain) >= 5 AS keeps_site
  FROM by_domain
)
SELECT day, province,
  CASE WHEN keeps_domain THEN 'domain' WHEN keeps_site THEN 'site' ELSE 'other' END AS grain,
  CASE WHEN keeps_domain THEN domain WHEN keeps_site THEN site ELSE '*' END AS name,
  count(*) AS lookups, count(DISTINCT client) AS clients
FROM by_site GROUP BY ALL
