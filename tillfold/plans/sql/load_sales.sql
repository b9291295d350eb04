-- uses: typed_rows
SELECT export_id, line_no, store_id, till_id, exported_at, sale_date, item_name, category,
       quantity, unit_price, revenue, remark
FROM typed_rows
WHERE sale_date IS NOT NULL
