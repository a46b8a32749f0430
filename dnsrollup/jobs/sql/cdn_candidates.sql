-- uses: normalize_domains, domain_sites
SELECT site, count(DISTINCT origin) AS origins, count(DISTINCT domain) AS aliases,
  sum(line_count)::BIGINT AS line_count, min(domain) AS example
FROM normalize_domains JOIN domain_sites USING (domain)
WHERE cdn_domain IS NULL AND suffix_runs > 1 GROUP BY ALL HAVING origins >= 3
