-- uses: store_languages, wording_maps
WITH text_keys AS (
    SELECT unnest(map_keys(words)) AS text_key FROM wording_maps UNION SELECT text_key FROM wordings
)
SELECT store_id, s.lang, k.text_key, coalesce(own.wording, english.wording, k.text_key) AS wording
FROM store_languages s CROSS JOIN text_keys k
LEFT JOIN wordings own ON own.text_key = k.text_key AND own.lang = s.lang
LEFT JOIN wordings english ON english.text_key = k.text_key AND english.lang = 'en'
