-- uses: site_lookups
SELECT DISTINCT site, unnest(addresses) AS address FROM site_lookups
