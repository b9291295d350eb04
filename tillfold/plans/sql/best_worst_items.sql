-- uses: item_performance
SELECT store_id, 'best' AS list_name, position, item_name, total_revenue, total_quantity
FROM item_performance WHERE position <= 3
UNION ALL
SELECT store_id, 'worst', position, item_name, total_revenue, total_quantity
FROM item_performance QUALIFY position > count(*) OVER (PARTITION BY store_id) - 3
