-- uses: keyed_lines, decoded_counters
WITH recount AS (
  SELECT row_key, count(DISTINCT (topic, partition_id, msg_offset)) AS new_cnt
  FROM keyed_lines WHERE day = '20240228' GROUP BY ALL
), stored_day AS (
  SELECT row_key, cnt AS old_cnt, true AS is_stored FROM decoded_counters WHERE day = '20240228'
)
SELECT row_key, old_cnt, new_cnt,
  CASE WHEN is_stored IS NULL THEN 'inserted' WHEN new_cnt IS NULL THEN 'deleted'
       WHEN old_cnt = new_cnt THEN 'unchanged' ELSE 'replaced' END AS outcome
FROM stored_day FULL JOIN recount USING (row_key)
