-- uses: weekly_metrics
SELECT store_id, slow_mover FROM weekly_metrics
