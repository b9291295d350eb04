-- uses: weekly_metrics
SELECT store_id, top_seller FROM weekly_metrics
