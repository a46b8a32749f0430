-- The lines that pass the rules of their own feed.
WITH split AS (
  SELECT m.*, s.min_fields, s.field_patterns AS patterns,
    string_split(log_line, field_delimiter) AS fields
  FROM dns_messages m JOIN job_settings s USING (topic)
  WHERE field_delimiter != ''
)
SELECT * EXCLUDE (min_fields, patterns), NULL::VARCHAR AS reject_reason FROM split
WHERE len(list_filter(fields[greatest(min_fields, 4):], lambda f: f != '')) > 0
  AND regexp_full_match(fields[1], patterns[1]) AND regexp_full_match(fields[2], patterns[2])
  AND regexp_full_match(fields[3], patterns[3]) AND regexp_full_match(fields[4], patterns[4])
  AND regexp_full_match(substr(fields[3], 11, 2), '[0-5][0-9]')
  -- In Java, unlike here, a dot stops at every kind of line break.
  AND NOT (patterns[2] = '.+' AND regexp_matches(fields[2], '[\r\x{85}\x{2028}\x{2029}]'))
