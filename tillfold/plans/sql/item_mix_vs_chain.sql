-- uses: item_performance
WITH pairs AS (
    SELECT store_id, item_name, total_revenue AS revenue,
           sum(total_revenue) OVER (PARTITION BY store_id) AS store_total
    FROM item_performance
    WHERE total_revenue > 0
)
SELECT store_id, item_name, revenue, revenue::DOUBLE / store_total::DOUBLE AS store_share,
       count(revenue) OVER peers AS peer_stores,
       (sum(revenue) OVER peers)::DOUBLE / (sum(store_total) OVER peers)::DOUBLE AS peer_share,
       store_share / peer_share AS mix_index
FROM pairs
WINDOW peers AS (
    PARTITION BY item_name ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
