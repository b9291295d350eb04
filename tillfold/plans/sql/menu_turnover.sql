-- uses: aged_sales
WITH menus AS (
    SELECT store_id, block_end AS week_end, list_distinct(list(item_name)) AS items
    FROM aged_sales GROUP BY ALL
), compared AS (
    SELECT m.store_id, m.week_end, m.items,
           coalesce(flatten(list(e.items) FILTER (e.week_end = m.week_end - 7)), []) AS just_before,
           coalesce(flatten(list(e.items)), []) AS ever_before
    FROM menus m LEFT JOIN menus e ON e.store_id = m.store_id AND e.week_end < m.week_end
    GROUP BY ALL
)
SELECT store_id, week_end, len(items) AS item_count,
       item_count - len(list_intersect(items, ever_before)) AS new_items,
       len(list_intersect(items, just_before)) AS kept_items,
       item_count - new_items - kept_items AS returned_items,
       len(just_before) - kept_items AS dropped_items
FROM compared
