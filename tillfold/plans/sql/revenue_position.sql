-- uses: item_performance
SELECT store_id, item_name, total_revenue, position::BIGINT AS position FROM item_performance
