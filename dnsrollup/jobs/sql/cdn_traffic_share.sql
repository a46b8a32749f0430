-- uses: site_lookups
SELECT day, cdn_domain, count(*) AS lookups,
  count(DISTINCT site) FILTER (NOT contains(site, cdn_domain)) AS origins,
  len(list_distinct(flatten(list(addresses)))) AS servers,
  count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM site_lookups GROUP BY day, cdn_domain QUALIFY cdn_domain IS NOT NULL
