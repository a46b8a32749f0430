-- uses: parsed_lines
SELECT fields[4] AS answers, answer_ip, count(*) AS line_count
FROM parsed_lines WHERE fields[4] IS NOT NULL GROUP BY ALL
