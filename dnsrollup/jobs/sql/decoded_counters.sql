-- Every stored row with the pieces of its key and the outcome of each test.
WITH split AS (
  SELECT *, string_split(row_key, '|') AS pieces, try_strptime(pieces[3], '%Y%m%d%H') AS parsed
  FROM stored_counters
)
SELECT row_key, cnt_text, day_text, pieces, pieces[3][:8] AS day, len(pieces) = 9 AS has_shape,
  pieces[1] = md5(substr(row_key, strpos(row_key, '|') + 1))[:8] AS has_salt,
  CASE WHEN strftime(parsed, '%Y%m%d%H') = pieces[3] AND year(parsed) >= 1970
        AND regexp_full_match(pieces[2], '0[1-9]|1[0-2]')
       THEN parsed + to_minutes(5 * (pieces[2]::INTEGER - 1)) END AS slot_start,
  CASE WHEN regexp_full_match(cnt_text, '[0-9]{1,18}') THEN cnt_text::BIGINT END AS cnt
FROM split
