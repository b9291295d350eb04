-- uses: load_sales
SELECT store_id, sale_date, count(*) AS row_count, sum(quantity)::BIGINT AS total_quantity,
       sum(revenue) AS total_revenue, max(exported_at) AS last_exported_at
FROM load_sales
GROUP BY ALL
