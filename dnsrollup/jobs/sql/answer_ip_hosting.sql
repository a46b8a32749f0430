-- uses: site_lookups
WITH listed AS (
  SELECT *, count(*) OVER (PARTITION BY address, site) AS site_total
  FROM (SELECT site, domain, addresses[1] AS head, unnest(addresses) AS address FROM site_lookups)
)
SELECT address, count(*) AS lookups, count(*) FILTER (address = head) AS first_listed,
  count(DISTINCT domain) AS domains, count(DISTINCT site) AS sites,
  first(site ORDER BY site_total DESC, site) AS top_site,
  max(site_total) / count(*) AS top_site_share
FROM listed GROUP BY ALL
