-- uses: post_picks, split_weeks, wording_maps
-- Every pick that any plan words, in both languages.
WITH picks AS (
    SELECT 'store' AS scope, store_id, content_type, item_name, sold
    FROM (SELECT store_id, unnest(['daily_special', 'top_seller', 'weekend_promo']) AS content_type
          FROM (SELECT store_id FROM store_languages UNION SELECT store_id FROM run_requests))
    LEFT JOIN post_picks USING (store_id, content_type)
    UNION ALL
    SELECT DISTINCT 'catalogue', NULL, 'daily_special', item_name, NULL FROM item_sales
    UNION ALL
    SELECT 'week', store_id, 'top_seller', item_name, sum(quantity)::BIGINT
    FROM split_weeks
    WHERE period = 'current' AND item_name IS NOT NULL
    GROUP BY store_id, item_name
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY sum(quantity) DESC, item_name) = 1
), featured AS (
    SELECT * REPLACE (coalesce(item_name,
               CASE WHEN content_type = 'daily_special' THEN words['default_item'] END) AS item_name)
    FROM (SELECT *, unnest(['en', 'sr']) AS lang FROM picks) JOIN wording_maps USING (lang)
), described AS (
    SELECT featured.*, replace(item_name, ' ', '') AS tag,
           coalesce(description, words['default_' || content_type]) AS description
    FROM featured LEFT JOIN dish_descriptions USING (item_name)
), filled AS (
    SELECT * EXCLUDE (words),
           list_transform(['post_', 'prompt_'], lambda kind: array_to_string(list_transform(
               regexp_extract_all(words[kind || content_type], '\{\w+\}|[^{]+|\{'),
               lambda piece: coalesce(CASE piece
                   WHEN '{item}' THEN item_name WHEN '{tag}' THEN tag
                   WHEN '{description}' THEN description WHEN '{sold}' THEN sold::VARCHAR
               END, piece)), '')) AS texts
    FROM described
)
SELECT * EXCLUDE (texts), texts[2] AS prompt,
       CASE WHEN item_name IS NOT NULL THEN texts[1]
            WHEN content_type = 'top_seller' THEN 'No data available to determine top seller.'
            ELSE 'No data available for weekend promo.' END AS text
FROM filled
