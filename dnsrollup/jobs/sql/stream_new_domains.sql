-- uses: lookup_events, warehouse_day_load
SELECT domain, arrived_at, topic, client, event_time, len(addresses) > 0 AS answered
FROM lookup_events ANTI JOIN warehouse_day_load USING (domain)
QUALIFY row_number() OVER (
  PARTITION BY domain ORDER BY arrived_at, topic, partition_id, msg_offset) = 1
