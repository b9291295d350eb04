-- uses: advice_texts, store_languages
SELECT * FROM advice_texts SEMI JOIN store_languages USING (store_id, lang)
