-- uses: located_lines
SELECT * FROM located_lines WHERE domain IS NOT NULL AND user_type != '-1'
