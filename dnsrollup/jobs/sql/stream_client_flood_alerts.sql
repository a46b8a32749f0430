-- uses: site_lookups
SELECT client, site, date_trunc('minute', event_time) AS minute_start, count(*) AS lookups,
  count(DISTINCT domain) AS domains, count(*) FILTER (len(addresses) = 0) AS unanswered
FROM site_lookups GROUP BY ALL HAVING lookups >= 20
