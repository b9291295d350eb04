-- uses: category_revenue
SELECT store_id, category, revenue_pct FROM category_revenue
