-- uses: normalize_domains, domain_sites
SELECT domain, cdn_domain, site AS origin_domain, NOT contains(site, cdn_domain) AS is_alias,
  sum(line_count)::BIGINT AS line_count
FROM normalize_domains JOIN domain_sites USING (domain) WHERE cdn_domain IS NOT NULL GROUP BY ALL
