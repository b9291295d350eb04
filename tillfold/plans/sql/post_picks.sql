-- uses: item_sales, store_languages
WITH considered AS (
    SELECT unnest(['daily_special', 'top_seller']) AS content_type, * FROM item_sales
    UNION ALL
    SELECT 'weekend_promo', * FROM item_sales
    QUALIFY weekday > 4 OR max(weekday) OVER (PARTITION BY store_id) < 5
), picks AS (
    SELECT store_id, content_type, item_name, sum(quantity)::BIGINT AS sold, sum(revenue) AS earned
    FROM considered
    GROUP BY store_id, content_type, item_name
    QUALIFY row_number() OVER (
        PARTITION BY store_id, content_type
        ORDER BY CASE WHEN content_type = 'daily_special' THEN earned ELSE sold END DESC, item_name) = 1
)
SELECT store_id, content_type, item_name, sold, earned AS revenue
FROM (SELECT store_id, unnest(['daily_special', 'top_seller', 'weekend_promo']) AS content_type
      FROM store_languages)
LEFT JOIN picks USING (store_id, content_type)
