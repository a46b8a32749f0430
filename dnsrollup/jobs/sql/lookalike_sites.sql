-- uses: site_lookups
WITH sites AS (
  SELECT site, count(*) AS lookups, count(DISTINCT client) AS clients,
    row_number() OVER (ORDER BY count(DISTINCT client) DESC, site) <= 100 AS is_popular
  FROM site_lookups GROUP BY site
)
SELECT s.site, p.site AS popular_site, s.lookups, s.clients, p.clients AS popular_clients
FROM sites s, sites p
WHERE p.is_popular AND NOT s.is_popular AND damerau_levenshtein(s.site, p.site) = 1
