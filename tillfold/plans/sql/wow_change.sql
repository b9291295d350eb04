-- uses: latest_week_figures
SELECT store_id, total_revenue, detail.previous_revenue, wow_change FROM latest_week_figures
