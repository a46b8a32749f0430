-- uses: normalize_domains, domain_sites
SELECT DISTINCT domain, site AS registered_domain, level
FROM normalize_domains JOIN domain_sites USING (domain)
