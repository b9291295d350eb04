-- uses: dispatch_requests, weekly_texts, menu_texts, worded_posts, week_bounds
WITH saved AS (
    SELECT r.store_id, output_name, request_id, r.lang, coalesce(last_day, week_end) AS week_end
    FROM (SELECT request_id, unnest(string_split(outputs, ',')) AS output_name
          FROM dispatch_requests WHERE outputs != '')
    JOIN checked_requests r USING (request_id)
    LEFT JOIN week_bounds USING (store_id)
    QUALIFY row_number() OVER (
        PARTITION BY r.store_id, output_name ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT store_id, output_name, request_id, lang, text
FROM saved JOIN weekly_texts USING (store_id, lang, week_end) WHERE output_name = 'weekly_report'
UNION ALL
SELECT store_id, output_name, request_id, lang, text
FROM saved JOIN menu_texts USING (store_id, lang) WHERE output_name = 'menu_analysis'
UNION ALL
SELECT store_id, output_name, request_id, lang, text
FROM saved JOIN worded_posts USING (store_id, lang)
WHERE scope = 'store' AND output_name = 'social_' || content_type
