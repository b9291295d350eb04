-- uses: week_figures
SELECT * FROM week_figures f
SEMI JOIN aged_sales s ON s.store_id = f.store_id AND s.store_latest = f.week_end
