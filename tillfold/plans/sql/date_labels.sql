-- uses: weekly_metrics
SELECT store_id, strftime(start_date, '%b %d') || ' - ' || strftime(end_date, '%b %d, %Y') AS period_label,
       strftime(end_date, '%m-%d') AS last_day_label
FROM weekly_metrics
