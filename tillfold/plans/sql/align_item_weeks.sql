-- uses: split_weeks
SELECT store_id, item_name,
       coalesce(sum(revenue) FILTER (period = 'current'), 0) AS current_revenue,
       coalesce(sum(revenue) FILTER (period = 'previous'), 0) AS previous_revenue,
       coalesce(sum(quantity) FILTER (period = 'current'), 0)::BIGINT AS current_qty,
       coalesce(sum(quantity) FILTER (period = 'previous'), 0)::BIGINT AS previous_qty
FROM split_weeks
WHERE item_name IS NOT NULL
GROUP BY ALL
