-- One label per clean name that has a verdict.
SELECT site, bool_or(is_malicious) AS label
FROM (
  SELECT is_malicious, regexp_replace(lower(replace(
    regexp_replace(domain_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(304), '_')),
    '[.?]$', '') AS site
  FROM domain_labels
) WHERE length(site) <= 256 AND regexp_full_match(site, '[0-9a-z][0-9a-z.-]*\.[a-z]{2,4}')
GROUP BY ALL
