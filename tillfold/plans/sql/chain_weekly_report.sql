-- uses: weekly_texts
SELECT lang, coalesce(text, 'No data found for the specified week.') AS text
FROM wording_maps LEFT JOIN (FROM weekly_texts WHERE store_id IS NULL) USING (lang)
