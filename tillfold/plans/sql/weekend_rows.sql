-- uses: item_sales
SELECT export_id, line_no, store_id, sale_date, item_name, quantity, revenue
FROM item_sales
QUALIFY weekday > 4 OR max(weekday) OVER (PARTITION BY store_id) < 5
