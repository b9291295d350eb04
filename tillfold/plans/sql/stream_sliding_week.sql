-- uses: load_sales
SELECT sale_date + ahead::INT AS window_end, sales_area, category, count(*) AS row_count,
       sum(quantity)::BIGINT AS total_quantity, sum(revenue) AS total_revenue
FROM (SELECT *, unnest(range(7)) AS ahead FROM load_sales) LEFT JOIN outlets USING (store_id)
WHERE category IS NOT NULL
GROUP BY ALL
