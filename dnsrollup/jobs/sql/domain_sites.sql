-- uses: normalize_domains
-- The site, level and CDN of every name in the log or in a counter key.
WITH names AS (
  SELECT domain, string_split(domain, '.') AS labels
  FROM (
    SELECT domain FROM normalize_domains
    UNION SELECT string_split(row_key, '|')[4] FROM stored_counters
  ) WHERE domain IS NOT NULL
), flagged AS (
  SELECT *, list_transform(labels, lambda label, i: i > 1 AND list_contains(string_split(
    'aero am arpa asia biz cc cd cm cn co com coop de dj edu es fm fr gov hk hu idv im in info io '
    || 'jobs jp la lu ly me mil mobi museum mx name net org pro pw sc sg sh so tel tl tm to travel '
    || 'tv tw us vc', ' '), label)) AS is_suffix
  FROM names
), runs AS (
  SELECT *,
    list_filter(range(2, len(labels) + 1), lambda i: is_suffix[i] AND NOT is_suffix[i - 1])
      AS starts
  FROM flagged
), providers AS (
  SELECT *, (
    SELECT min(cdn_domain) FROM cdn_domains
    WHERE len(starts) > 0 AND contains(array_to_string(labels[starts[1] - 1:], '.'), cdn_domain)
  ) AS cdn_domain
  FROM runs
)
SELECT domain, cdn_domain, len(starts) AS suffix_runs,
  CASE WHEN is_suffix[starts[1] + 1] THEN array_to_string(labels[starts[1] - 1:starts[1] + 1], '.')
       ELSE array_to_string(labels[starts[1] - 1:starts[1]], '.') END AS origin,
  CASE WHEN len(starts) = 0 THEN domain
       WHEN cdn_domain IS NULL THEN array_to_string(labels[starts[-1] - 1:], '.')
       ELSE origin END AS site,
  CASE WHEN len(starts) = 0 THEN -1
       WHEN cdn_domain IS NULL THEN starts[-1] - 1
       ELSE starts[1] - 1 END::INTEGER AS level
FROM providers
