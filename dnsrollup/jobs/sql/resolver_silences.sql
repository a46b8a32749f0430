WITH pauses AS (
  SELECT topic, msg_key, arrived_at AS silent_from,
    lead(arrived_at) OVER (PARTITION BY topic, msg_key ORDER BY arrived_at) AS resumed,
    coalesce(resumed, (SELECT max(arrived_at) FROM dns_messages)) AS silent_until
  FROM (SELECT DISTINCT topic, msg_key, arrived_at FROM dns_messages WHERE msg_key IS NOT NULL)
)
SELECT topic, msg_key, silent_from, silent_until,
  (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
  resumed IS NULL AS is_open
FROM pauses WHERE silent_until > silent_from + INTERVAL 1800 SECOND
