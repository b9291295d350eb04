-- uses: recommendation_texts
SELECT store_id, seq, action, lang, label
FROM recommendations JOIN recommendation_texts USING (store_id, seq)
