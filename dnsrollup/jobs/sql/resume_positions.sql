WITH partitions AS (
  SELECT topic, partition_id FROM dns_messages
  UNION SELECT topic, partition_id FROM retention_marks
  UNION SELECT topic, partition_id FROM offset_commits
), saved AS (
  SELECT * FROM offset_commits
  QUALIFY commit_id = max(commit_id) OVER (PARTITION BY consumer_group, topic, partition_id)
), marks AS (
  SELECT topic, partition_id, max(earliest_offset) AS mark FROM retention_marks GROUP BY ALL
), starts AS (
  SELECT topic, partition_id, saved_offset, coalesce(mark, 0) AS earliest_offset,
    CASE WHEN saved_offset IS NULL THEN 'unsaved'
         WHEN saved_offset < earliest_offset THEN 'expired' ELSE 'saved' END AS status,
    CASE status WHEN 'saved' THEN saved_offset ELSE earliest_offset END AS start_offset,
    CASE status WHEN 'expired' THEN earliest_offset - saved_offset ELSE 0 END AS lost_offsets
  FROM partitions JOIN job_settings USING (topic)
  LEFT JOIN saved USING (consumer_group, topic, partition_id)
  LEFT JOIN marks USING (topic, partition_id)
)
SELECT *, (
  SELECT count(DISTINCT msg_offset) FROM dns_messages m
  WHERE m.topic = s.topic AND m.partition_id = s.partition_id AND msg_offset >= start_offset
) AS backlog
FROM starts s
