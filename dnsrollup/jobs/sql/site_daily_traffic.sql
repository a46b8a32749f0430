-- uses: site_lookups
SELECT day, site, count(*) AS lookups, count(DISTINCT client) AS clients,
  count(DISTINCT domain) AS domains, count(*) FILTER (len(addresses) = 0) AS unanswered,
  unanswered / lookups AS unanswered_rate, max(level) AS deepest_level
FROM site_lookups GROUP BY day, site
