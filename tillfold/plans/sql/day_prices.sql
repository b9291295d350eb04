-- uses: item_sales
SELECT store_id, item_name, sale_date, first(unit_price ORDER BY sold DESC, unit_price DESC) AS price,
       sum(sold) AS units, sum(earned) AS revenue
FROM (SELECT store_id, item_name, sale_date, unit_price, sum(quantity) AS sold, sum(revenue) AS earned
      FROM item_sales WHERE quantity > 0 AND unit_price > 0 GROUP BY ALL)
GROUP BY ALL
