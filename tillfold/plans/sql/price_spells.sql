-- uses: day_prices
SELECT store_id, item_name, price, min(sale_date) AS valid_from, max(sale_date) AS last_sold,
       count(*) AS days_sold, sum(units)::BIGINT AS units, sum(revenue) AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, item_name ORDER BY sale_date)
                - row_number() OVER (PARTITION BY store_id, item_name, price ORDER BY sale_date) AS run
      FROM day_prices)
GROUP BY store_id, item_name, price, run
