-- uses: weekly_metrics
SELECT store_id, total_revenue, total_qty, start_date, end_date FROM weekly_metrics
