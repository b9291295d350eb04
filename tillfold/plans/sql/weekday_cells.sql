-- uses: store_and_chain_sales
WITH sold AS (
    SELECT store_id, item_name, weekday, sum(quantity) AS quantity FROM store_and_chain_sales GROUP BY ALL
)
SELECT sold.store_id, item_name, seen.weekday,
       coalesce(sum(quantity) FILTER (sold.weekday = seen.weekday), 0)::BIGINT AS quantity
FROM sold
JOIN (SELECT DISTINCT store_id, weekday FROM sold) seen ON seen.store_id IS NOT DISTINCT FROM sold.store_id
GROUP BY ALL
