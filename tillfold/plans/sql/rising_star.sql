-- uses: weekly_metrics
SELECT store_id, rising_star, rising_star_pct FROM weekly_metrics
