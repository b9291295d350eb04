-- uses: weekly_metrics
SELECT * FROM weekly_metrics
