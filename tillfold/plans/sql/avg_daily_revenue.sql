-- uses: latest_week_figures
SELECT store_id, total_revenue, detail.trading_days, avg_daily FROM latest_week_figures
