-- uses: recommendations, chain_item_performance
SELECT item_name, store_count,
       count(*) FILTER (rule = 'top') AS top_stores,
       count(*) FILTER (rule = 'discount') AS discount_stores,
       count(*) FILTER (rule = 'remove') AS remove_stores,
       count(*) FILTER (rule = 'weekend') AS weekend_stores,
       CASE WHEN top_stores > store_count / 2 THEN 'promote'
            WHEN remove_stores > store_count / 2 THEN 'remove'
            WHEN discount_stores + remove_stores > store_count / 2 THEN 'discount'
            ELSE 'keep' END AS verdict
FROM chain_item_performance LEFT JOIN recommendations USING (item_name)
GROUP BY item_name, store_count
