-- uses: ranked_items
SELECT * EXCLUDE (store_count) FROM ranked_items WHERE store_id IS NOT NULL
