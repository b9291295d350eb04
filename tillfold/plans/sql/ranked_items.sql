-- uses: store_and_chain_sales
WITH items AS (
    SELECT store_id, item_name, sum(revenue) AS total_revenue, sum(quantity)::BIGINT AS total_quantity,
           avg(unit_price) AS avg_price, count(DISTINCT sale_date) AS days_sold,
           count(DISTINCT seller) AS store_count,
           row_number() OVER (PARTITION BY store_id ORDER BY total_revenue DESC, item_name) AS by_revenue,
           row_number() OVER (PARTITION BY store_id ORDER BY total_quantity DESC) AS by_units
    FROM store_and_chain_sales
    GROUP BY store_id, item_name
)
SELECT store_id, item_name, total_revenue, total_quantity, avg_price, days_sold,
       by_revenue::INT AS position,
       floor(avg(by_revenue) OVER (PARTITION BY store_id, total_revenue))::INT AS revenue_rank,
       floor(avg(by_units) OVER (PARTITION BY store_id, total_quantity))::INT AS volume_rank,
       store_count
FROM items
