-- uses: keyed_lines
SELECT result_key, count(*) AS cnt, day FROM keyed_lines GROUP BY ALL
