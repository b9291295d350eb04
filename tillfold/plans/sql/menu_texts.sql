-- uses: menu_lines
SELECT store_id, lang, string_agg(line, chr(10) ORDER BY section, seq) AS text FROM menu_lines GROUP BY ALL
