-- uses: advice_rows
SELECT * EXCLUDE (store_id) FROM advice_rows WHERE store_id IS NULL
