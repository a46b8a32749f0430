-- uses: parsed_lines
SELECT fields[1] AS src_ip, ip_number, count(*) AS line_count
FROM parsed_lines WHERE fields[1] IS NOT NULL GROUP BY ALL
