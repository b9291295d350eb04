-- uses: item_performance
SELECT p.item_name, CASE WHEN d.item_name IS NULL THEN 'unlisted' ELSE 'blank' END AS problem,
       count(*) AS store_count, sum(total_revenue) AS total_revenue,
       count(*) FILTER (position = 1) AS featured_stores
FROM item_performance p LEFT JOIN dish_descriptions d ON d.item_name = p.item_name
WHERE description IS NULL OR description = ''
GROUP BY ALL
