-- uses: item_performance
SELECT store_id, item_name, total_quantity, volume_rank FROM item_performance
