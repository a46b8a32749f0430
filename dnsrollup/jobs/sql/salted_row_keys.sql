-- uses: keyed_lines
SELECT row_key, result_key, count(*) AS cnt, day FROM keyed_lines GROUP BY ALL
