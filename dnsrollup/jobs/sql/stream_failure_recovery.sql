-- uses: lookup_events
SELECT f.topic, f.partition_id, f.msg_offset, f.client, f.domain, f.event_time,
  min(date_diff('second', f.event_time, s.event_time)) AS recovered_after
FROM lookup_events f
LEFT JOIN (SELECT * FROM lookup_events WHERE len(addresses) > 0) s
  ON s.client = f.client AND s.domain = f.domain
  AND s.event_time BETWEEN f.event_time AND f.event_time + INTERVAL 60 SECOND
WHERE len(f.addresses) = 0 GROUP BY ALL
