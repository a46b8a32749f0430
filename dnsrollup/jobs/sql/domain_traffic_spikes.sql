-- uses: lookup_events
WITH slots AS (
  SELECT domain, time_bucket(INTERVAL 5 MINUTE, event_time) AS slot_start, count(*) AS lookups,
    count(DISTINCT client) AS clients
  FROM lookup_events GROUP BY ALL
)
SELECT s.*, coalesce(sum(e.lookups), 0) / 12 AS baseline
FROM slots s LEFT JOIN slots e ON e.domain = s.domain
  AND e.slot_start < s.slot_start AND e.slot_start >= s.slot_start - INTERVAL 1 HOUR
WHERE s.lookups >= 10
GROUP BY ALL HAVING 12 * s.lookups > 5 * coalesce(sum(e.lookups), 0)
