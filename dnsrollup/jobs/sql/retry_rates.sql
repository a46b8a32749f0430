-- uses: lookup_events
WITH ordered AS (
  SELECT *, event_time <= lag(event_time) OVER w + INTERVAL 5 SECOND AS is_retry,
    len(lag(addresses) OVER w) = 0 AS after_failure
  FROM (SELECT DISTINCT * FROM lookup_events)
  WINDOW w AS (PARTITION BY client, domain ORDER BY event_time, topic, partition_id, msg_offset)
)
SELECT topic, date_trunc('hour', event_time) AS hour_start, count(*) AS lookups,
  count(*) FILTER (is_retry) AS retries,
  count(*) FILTER (is_retry AND after_failure) AS retries_after_failure,
  retries / lookups AS retry_rate
FROM ordered GROUP BY topic, hour_start
