-- uses: aged_sales
WITH items AS (
    SELECT store_id, item_name, min(sale_date) AS first_sold, max(sale_date) AS last_sold,
           count(DISTINCT sale_date)::INT AS days_sold
    FROM aged_sales
    WHERE store_age < 56 AND quantity > 0 AND item_name IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, item_name, last_sold, days_sold,
       (count(*) FILTER (sale_date BETWEEN first_sold AND last_sold))::INT AS days_offered,
       (count(*) FILTER (sale_date > last_sold))::INT AS silent_days,
       pow(1 - (days_sold + 1) / (days_offered + 2), silent_days) AS chance
FROM items JOIN (SELECT DISTINCT store_id, sale_date FROM aged_sales) USING (store_id)
GROUP BY store_id, item_name, last_sold, days_sold
HAVING round(chance, 12) < 0.01
