-- uses: week_figures
SELECT * EXCLUDE (store_id, week_end, detail) FROM week_figures WHERE store_id IS NULL
UNION ALL
SELECT 0, 0, 0, 0, 'N/A', 'N/A', 'N/A', 0, NULL, NULL WHERE NOT EXISTS (FROM load_sales)
