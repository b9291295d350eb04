-- uses: menu_lines, store_languages
SELECT * FROM menu_lines SEMI JOIN store_languages USING (store_id, lang)
