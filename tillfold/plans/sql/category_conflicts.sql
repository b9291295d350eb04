-- uses: item_sales
WITH usual AS (
    SELECT item_name, category AS usual_category,
           count(*) / sum(count(*)) OVER (PARTITION BY item_name) AS usual_share
    FROM item_sales
    WHERE category IS NOT NULL
    GROUP BY item_name, category
    QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY count(*) DESC, category) = 1
)
SELECT store_id, item_name, category, usual_category, usual_share, count(*) AS row_count,
       sum(revenue) AS revenue, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM item_sales JOIN usual USING (item_name)
WHERE category != usual_category
GROUP BY ALL
