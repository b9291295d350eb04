-- uses: typed_rows
SELECT date_trunc('hour', exported_at) AS hour_start, sales_area, count(*) AS rows_read,
       count(*) FILTER (sale_date IS NULL) AS bad_dates,
       count(sale_date) FILTER (item_name IS NULL) AS null_items,
       count(sale_date) FILTER (revenue = 0) AS zero_revenue_rows,
       count(*) FILTER (exported_at::DATE - sale_date >= 2) AS late_rows
FROM typed_rows LEFT JOIN outlets USING (store_id)
GROUP BY ALL
