-- uses: checked_lines
-- Every line with its fields interpreted.
WITH stripped AS (
  SELECT *,
    -- U+0130 has a lower case of two characters, which lower() shortens to an ASCII letter.
    regexp_replace(lower(replace(
      regexp_replace(fields[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(304), '_')),
      '[.?]$', '') AS name,
    regexp_replace(fields[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS answer_list
  FROM checked_lines
)
SELECT * EXCLUDE (name, answer_list),
  CASE WHEN fields[1] = '' THEN -1 ELSE list_sum(list_transform(
    string_split(fields[1], '.')[1:4],
    lambda piece, i: coalesce(
      CASE WHEN regexp_full_match(piece, '[+-]?[0-9]+') THEN TRY_CAST(piece AS INTEGER) % 256 END, 0
    ) * (1::BIGINT << (8 * (4 - i))))) END::BIGINT AS ip_number,
  CASE WHEN length(name) <= 256 AND regexp_full_match(name, '[0-9a-z][0-9a-z.-]*\.[a-z]{2,4}')
       THEN name END AS domain,
  CASE WHEN fields[4] = '' THEN '-1'
       WHEN NOT contains(fields[4], ';') THEN fields[4]
       WHEN replace(answer_list, ';', '') = '' THEN '-1'
       ELSE split_part(answer_list, ';', 1) END AS answer_ip,
  substr(fields[3], 1, 10) AS hour,
  lpad((TRY_CAST(substr(fields[3], 11, 2) AS INTEGER) // 5 + 1)::VARCHAR, 2, '0') AS slot
FROM stripped
