-- uses: latest_week_figures
SELECT * EXCLUDE (week_end, detail) FROM latest_week_figures
