-- uses: item_performance
SELECT store_id, item_name, total_revenue, revenue_rank FROM item_performance
