-- uses: load_sales
SELECT export_id, line_no, store_id, quantity, unit_price, revenue FROM load_sales
