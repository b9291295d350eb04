-- uses: item_sales
SELECT sales_area, item_name, sum(quantity)::BIGINT AS est_quantity,
       (sum(est_quantity) OVER (PARTITION BY sales_area))::BIGINT AS area_quantity
FROM item_sales LEFT JOIN outlets USING (store_id)
WHERE quantity > 0
GROUP BY sales_area, item_name
QUALIFY 100 * est_quantity >= area_quantity
