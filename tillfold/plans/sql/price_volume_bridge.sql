-- uses: align_item_weeks, latest_week_figures
WITH items AS (
    SELECT *, current_revenue - previous_revenue AS change,
           CASE WHEN current_qty > 0 AND previous_qty > 0 THEN
               sign(previous_revenue) * (current_qty - previous_qty)::HUGEINT
               * ((abs(previous_revenue * 20000)::HUGEINT + previous_qty) // (2 * previous_qty))
           END AS volume
    FROM align_item_weeks
), effects AS (
    SELECT store_id,
           sum(volume)::DECIMAL(38,0) * 0.0001 AS volume,
           sum(change) FILTER (current_qty > 0 AND previous_qty > 0) AS kept,
           sum(change) FILTER (current_qty > 0 AND previous_qty <= 0) AS gained,
           sum(change) FILTER (current_qty <= 0 AND previous_qty > 0) AS lost
    FROM items
    GROUP BY store_id
)
SELECT store_id, total_revenue - detail.previous_revenue AS revenue_change,
       coalesce(volume, 0) AS volume_effect, coalesce(kept - volume, 0) AS price_effect,
       coalesce(gained, 0) AS new_effect, coalesce(lost, 0) AS lost_effect,
       revenue_change - volume_effect - price_effect - new_effect - lost_effect AS other_effect
FROM latest_week_figures LEFT JOIN effects USING (store_id)
