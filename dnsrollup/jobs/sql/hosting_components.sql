-- uses: site_addresses
WITH RECURSIVE smallest(site, component) USING KEY (site) AS (
  SELECT DISTINCT site, site FROM site_addresses
  UNION ALL
  SELECT u.site, min(offer.component)
  FROM (
    SELECT address, min(component) AS component
    FROM smallest JOIN site_addresses USING (site) GROUP BY address
  ) offer
  JOIN site_addresses u USING (address)
  JOIN recurring.smallest known ON known.site = u.site
  WHERE offer.component < known.component GROUP BY u.site
), sizes AS (
  SELECT component, count(DISTINCT site) AS component_sites,
    count(DISTINCT address) AS component_addresses
  FROM smallest JOIN site_addresses USING (site) GROUP BY ALL
)
SELECT site, component, component_sites, component_addresses
FROM smallest JOIN sizes USING (component)
