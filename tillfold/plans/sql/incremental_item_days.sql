-- uses: load_sales
SELECT store_id, sale_date, item_name, count(*) AS row_count, sum(quantity)::BIGINT AS total_quantity,
       sum(revenue) AS total_revenue, sum(unit_price) AS price_sum
FROM load_sales
GROUP BY ALL
