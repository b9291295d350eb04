-- uses: item_sales
SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY sum(quantity) DESC, item_name))::INT AS position,
       item_name, sum(quantity)::BIGINT AS sold, sum(revenue) AS revenue
FROM item_sales
GROUP BY store_id, item_name
QUALIFY position <= 3
