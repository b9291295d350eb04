-- uses: aged_sales
WITH items AS (
    SELECT store_id, block_end AS week_end, item_name, count(*) FILTER (is_late) AS late,
           sum(revenue) FILTER (NOT is_late) AS at_first, sum(revenue) AS at_last
    FROM (SELECT *, exported_at >= block_end + INTERVAL 30 HOUR AS is_late FROM aged_sales)
    GROUP BY ALL
)
SELECT store_id, week_end, sum(late)::BIGINT AS late_rows,
       coalesce(sum(at_first), 0) AS first_revenue, sum(at_last) AS final_revenue,
       coalesce(first(item_name ORDER BY at_first DESC, item_name)
                FILTER (item_name IS NOT NULL AND at_first IS NOT NULL), 'N/A') AS first_top_seller,
       coalesce(first(item_name ORDER BY at_last DESC, item_name)
                FILTER (item_name IS NOT NULL), 'N/A') AS final_top_seller
FROM items
GROUP BY ALL
HAVING sum(late) > 0
