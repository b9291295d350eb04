-- uses: aged_sales
WITH units AS (
    SELECT store_id, item_name, store_age, sum(quantity) AS units
    FROM aged_sales WHERE store_age < 56 GROUP BY ALL
)
SELECT store_id, item_name, count(*)::INT AS trading_days, avg(coalesce(units, 0)) AS mean_units,
       regr_slope(coalesce(units, 0), -store_age) AS slope
FROM (SELECT DISTINCT store_id, item_name FROM units WHERE item_name IS NOT NULL)
JOIN (SELECT DISTINCT store_id, store_age FROM units) USING (store_id)
LEFT JOIN units USING (store_id, item_name, store_age)
GROUP BY ALL
HAVING count(*) >= 14
