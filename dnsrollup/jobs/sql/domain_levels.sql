-- uses: normalize_domains, domain_sites
SELECT level, count(DISTINCT domain) AS domains, count(DISTINCT site) AS sites,
  sum(line_count)::BIGINT AS line_count
FROM normalize_domains JOIN domain_sites USING (domain) GROUP BY ALL
