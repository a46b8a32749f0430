WITH hours AS (
  SELECT consumer_group, topic, partition_id, date_trunc('hour', saved_at) AS hour_start
  FROM offset_commits
  UNION
  SELECT consumer_group, topic, partition_id, date_trunc('hour', arrived_at)
  FROM dns_messages JOIN (SELECT DISTINCT consumer_group, topic, partition_id FROM offset_commits)
    USING (topic, partition_id)
), positions AS (
  SELECT h.*, count(*) FILTER (saved_at >= hour_start) AS commits,
    first(saved_offset ORDER BY commit_id DESC) AS saved_offset
  FROM hours h LEFT JOIN offset_commits c
    ON c.consumer_group = h.consumer_group AND c.topic = h.topic AND c.partition_id = h.partition_id
    AND saved_at < hour_start + INTERVAL 1 HOUR
  GROUP BY ALL
), ends AS (
  SELECT *, (
    SELECT max(msg_offset) + 1 FROM dns_messages m
    WHERE m.topic = p.topic AND m.partition_id = p.partition_id
      AND arrived_at < hour_start + INTERVAL 1 HOUR
  ) AS log_end
  FROM positions p
)
SELECT *, log_end - saved_offset AS lag,
  coalesce(saved_offset < log_end AND saved_offset <= lag(saved_offset) OVER w, false) AS is_stalled
FROM ends WINDOW w AS (PARTITION BY consumer_group, topic, partition_id ORDER BY hour_start)
