-- uses: site_lookups
WITH audiences AS (
  SELECT *, count(*) OVER (PARTITION BY site) AS clients
  FROM (SELECT DISTINCT site, client FROM site_lookups) QUALIFY clients >= 5
)
SELECT a.site AS site_a, b.site AS site_b, count(*) AS shared_clients,
  count(*) / (a.clients + b.clients - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.client = b.client AND a.site < b.site
GROUP BY a.site, b.site, a.clients, b.clients HAVING similarity >= 0.5
