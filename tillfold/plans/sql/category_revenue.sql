-- uses: category_shares
SELECT store_id, category, revenue AS total_revenue, quantity AS total_quantity, item_count, revenue_pct,
       (row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, category))::INT AS position
FROM category_shares
WHERE scope = 'all'
