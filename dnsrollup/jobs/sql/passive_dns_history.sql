-- uses: answered_counters, lookup_events
SELECT domain, address, min(seen) AS first_seen, max(seen) AS last_seen,
  sum(weight)::BIGINT AS sightings, bool_and(from_log) AS is_new
FROM (
  SELECT domain, answer_ip AS address, slot_start AS seen, cnt AS weight, false AS from_log
  FROM answered_counters
  UNION ALL
  SELECT domain, unnest(addresses), time_bucket(INTERVAL 5 MINUTE, event_time), 1, true
  FROM lookup_events
) GROUP BY ALL
