-- uses: week_labels, week_bounds
SELECT store_id, revenue_label, avg_daily_label, change_label
FROM week_labels JOIN week_bounds USING (store_id, week_end)
