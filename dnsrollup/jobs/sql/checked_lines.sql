-- Every message with its fields and the first rule that it breaks.
SELECT *,
  CASE WHEN fields IS NULL OR len(fields) < 4 THEN 'too_few_fields'
       WHEN NOT regexp_full_match(fields[1], '[0-9]{1,3}(\.[0-9]{1,3}){3}') THEN 'field_0'
       WHEN NOT regexp_full_match(fields[2], '[^\n\r\x{85}\x{2028}\x{2029}]+') THEN 'field_1'
       WHEN NOT regexp_full_match(fields[3], '[0-9]{10}[0-5][0-9][0-5][0-9]') THEN 'field_2'
       WHEN NOT regexp_full_match(fields[4], '[0-9.;]*') THEN 'field_3' END AS reject_reason
FROM (
  SELECT *,
    CASE WHEN log_line = '' THEN ['']
         WHEN rtrim(log_line, '|') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(log_line, '|'), '|') END AS fields
  FROM dns_messages
)
