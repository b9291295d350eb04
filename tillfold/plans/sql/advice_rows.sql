-- uses: ranked_items, item_lifts
WITH items AS (
    SELECT i.*, ratio AS lift, count(*) OVER menu AS n, greatest(1, n // 3) AS k,
           median(total_quantity) OVER menu AS median_quantity
    FROM ranked_items i
    JOIN item_lifts l ON l.store_id IS NOT DISTINCT FROM i.store_id AND l.item_name = i.item_name
    WINDOW menu AS (PARTITION BY i.store_id)
), met AS (
    SELECT *, 1 AS part, position AS place, 'top' AS rule FROM items WHERE position <= k
    UNION ALL
    SELECT *, 2, position, CASE WHEN total_quantity < median_quantity / 2 THEN 'remove' ELSE 'discount' END
    FROM items WHERE position > n - k
    UNION ALL
    SELECT *, 3, 0, 'weekend' FROM items WHERE lift > 2
)
SELECT store_id, (row_number() OVER (PARTITION BY store_id ORDER BY part, place, item_name))::INT AS seq,
       item_name, rule, CASE WHEN part = 2 THEN rule ELSE 'promote' END AS action,
       total_revenue, total_quantity, median_quantity, CASE WHEN part = 3 THEN lift END AS ratio
FROM met
