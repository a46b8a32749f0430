-- uses: lookup_events, domain_sites
SELECT * FROM lookup_events JOIN domain_sites USING (domain)
