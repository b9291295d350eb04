-- uses: advice_rows
SELECT * FROM advice_rows WHERE store_id IS NOT NULL
