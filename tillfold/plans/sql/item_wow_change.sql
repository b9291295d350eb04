-- uses: align_item_weeks
SELECT store_id, item_name, current_revenue, previous_revenue,
       CASE WHEN previous_revenue > 0
            THEN (current_revenue - previous_revenue)::DOUBLE / previous_revenue::DOUBLE * 100
            ELSE 0 END AS change_pct
FROM align_item_weeks
