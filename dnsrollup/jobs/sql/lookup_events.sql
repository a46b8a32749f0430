-- uses: dated_lines
SELECT topic, partition_id, msg_offset, arrived_at, fields[1] AS client, domain, event_time,
  hour[:8] AS day,
  list_filter(entries, lambda entry, i: list_position(entries, entry) = i AND regexp_full_match(
    entry || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){4}')) AS addresses
FROM (SELECT *, string_split(fields[4], ';') AS entries FROM dated_lines)
WHERE domain IS NOT NULL AND event_time IS NOT NULL
