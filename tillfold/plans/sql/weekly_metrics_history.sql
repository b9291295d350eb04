-- uses: week_figures
SELECT * EXCLUDE (detail) FROM week_figures f
SEMI JOIN aged_sales s ON s.store_id = f.store_id AND s.block_end = f.week_end
