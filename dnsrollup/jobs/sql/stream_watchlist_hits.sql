-- uses: lookup_events, site_verdicts
WITH entries AS (
  SELECT domain, arg_max(site, length(site)) AS listed_domain
  FROM (SELECT DISTINCT domain FROM lookup_events)
  JOIN site_verdicts ON label AND (domain = site OR ends_with(domain, '.' || site))
  GROUP BY ALL
)
SELECT client, listed_domain, count(*) AS hits, min(event_time) AS first_time,
  max(event_time) AS last_time
FROM lookup_events JOIN entries USING (domain) GROUP BY ALL
