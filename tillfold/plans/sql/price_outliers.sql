-- uses: item_sales
WITH priced AS (
    SELECT *, unit_price::DECIMAL(30,5) AS price, median(price) OVER (PARTITION BY item_name) AS middle
    FROM item_sales
    WHERE unit_price > 0
)
SELECT export_id, line_no, store_id, sale_date, item_name, unit_price, revenue,
       middle::DOUBLE AS median_price, CASE WHEN price > middle THEN 'high' ELSE 'low' END AS direction
FROM priced
WHERE price > 3 * middle OR 3 * price < middle
