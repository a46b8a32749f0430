-- uses: site_addresses, site_verdicts
WITH RECURSIVE links AS (
  SELECT * FROM site_addresses LEFT JOIN site_verdicts USING (site)
), risks(step, site, label, risk) AS (
  SELECT DISTINCT 0, site, label, coalesce(label::DOUBLE, 0) FROM links
  UNION ALL
  SELECT step + 1, site, label, coalesce(label::DOUBLE, avg(risk))
  FROM (
    SELECT step, address, avg(risk) AS risk
    FROM risks JOIN site_addresses USING (site) WHERE step < 10 GROUP BY step, address
  ) JOIN links USING (address)
  GROUP BY step, site, label
)
SELECT site, label, risk FROM risks WHERE step = 10
