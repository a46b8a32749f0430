-- uses: site_lookups
WITH names AS (
  SELECT day, client, site, domain,
    array_to_string(string_split(domain, '.')[:level - 1], '') AS prefix, count(*) AS asked
  FROM site_lookups WHERE level > 1 AND prefix != '' GROUP BY ALL
), suspects AS (
  SELECT day, client, site, sum(asked)::BIGINT AS lookups, count(*) AS domains,
    sum(length(prefix))::BIGINT AS prefix_chars, string_agg(prefix, '') AS pooled
  FROM names GROUP BY ALL HAVING domains >= 20 AND prefix_chars >= 30 * domains
)
SELECT * EXCLUDE (pooled), list_entropy(string_split(pooled, '')) AS entropy FROM suspects
