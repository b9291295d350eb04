-- uses: item_performance
SELECT store_id, median(total_quantity) AS median_quantity FROM item_performance GROUP BY ALL
