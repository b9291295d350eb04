-- uses: item_sales
-- Every item sale twice: under its store, and under a null store_id for the whole chain.
SELECT store_id AS seller, * FROM item_sales
UNION ALL
SELECT store_id, * REPLACE (NULL AS store_id) FROM item_sales
