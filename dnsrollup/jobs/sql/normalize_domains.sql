-- uses: parsed_lines
SELECT fields[2] AS raw_domain, domain, count(*) AS line_count
FROM parsed_lines WHERE fields[2] IS NOT NULL GROUP BY ALL
