-- uses: decoded_counters
SELECT * FROM (
  SELECT row_key, unnest([
    CASE WHEN cnt IS NULL THEN 'bad_count' END,
    CASE WHEN NOT has_shape THEN 'bad_shape' END,
    CASE WHEN has_shape AND NOT has_salt THEN 'bad_salt' END,
    CASE WHEN has_shape AND slot_start IS NULL THEN 'bad_time' END,
    CASE WHEN has_shape AND day_text IS DISTINCT FROM day THEN 'bad_day' END
  ]) AS fault
  FROM decoded_counters
) WHERE fault IS NOT NULL
