-- uses: menu_texts, store_languages
SELECT * FROM menu_texts SEMI JOIN store_languages USING (store_id, lang)
