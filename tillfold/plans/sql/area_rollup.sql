-- uses: aged_sales
WITH weeks AS (
    SELECT *, chain_age < 7 AS is_current
    FROM aged_sales LEFT JOIN outlets USING (store_id)
    WHERE chain_age < 14
)
SELECT CASE grouping(sales_area, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'area' ELSE 'chain' END AS level,
       sales_area, store_id,
       coalesce(sum(revenue) FILTER (is_current), 0) AS current_revenue,
       coalesce(sum(revenue) FILTER (NOT is_current), 0) AS previous_revenue,
       CASE WHEN previous_revenue > 0
            THEN (current_revenue - previous_revenue)::DOUBLE / previous_revenue::DOUBLE * 100
            ELSE 0 END AS wow_change,
       coalesce(sum(quantity) FILTER (is_current), 0)::BIGINT AS total_qty,
       count(DISTINCT store_id) FILTER (is_current) AS active_stores,
       count(DISTINCT item_name) FILTER (is_current) AS item_count
FROM weeks
GROUP BY ROLLUP (sales_area, store_id)
