-- uses: weekday_cells, store_languages, wording_maps
SELECT store_id, item_name, weekday, lang, words['day_' || weekday] AS day_name, quantity
FROM weekday_cells JOIN store_languages USING (store_id) JOIN wording_maps USING (lang)
