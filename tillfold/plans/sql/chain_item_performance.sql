-- uses: ranked_items
SELECT * EXCLUDE (store_id) FROM ranked_items WHERE store_id IS NULL
