-- uses: parsed_lines
-- The passing lines with their time, which is null unless it is real.
SELECT * EXCLUDE (parsed),
  CASE WHEN strftime(parsed, '%Y%m%d%H%M%S') = fields[3] AND year(parsed) >= 1970
       THEN parsed END AS event_time
FROM (
  SELECT *, try_strptime(fields[3], '%Y%m%d%H%M%S') AS parsed
  FROM parsed_lines WHERE reject_reason IS NULL
)
