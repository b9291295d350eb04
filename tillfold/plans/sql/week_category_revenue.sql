-- uses: category_shares
SELECT store_id, category, revenue, revenue_pct FROM category_shares WHERE scope = 'week'
