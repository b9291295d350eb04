-- uses: weekly_texts, week_bounds, store_languages
SELECT store_id, lang, text
FROM weekly_texts JOIN week_bounds USING (store_id, week_end) JOIN store_languages USING (store_id, lang)
