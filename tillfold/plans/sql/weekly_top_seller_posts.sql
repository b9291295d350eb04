-- uses: worded_posts, week_bounds
SELECT store_id, week_end, lang, item_name, sold, text
FROM worded_posts JOIN store_languages USING (store_id, lang) JOIN week_bounds USING (store_id)
WHERE scope = 'week'
