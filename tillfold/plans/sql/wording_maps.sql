WITH text_keys AS (
    SELECT unnest(
        ['weekly_title', 'total_revenue', 'total_qty', 'avg_daily', 'top_seller', 'slow_mover',
         'rising_star', 'menu_title', 'best_items', 'worst_items', 'categories', 'advice',
         'day_0', 'day_1', 'day_2', 'day_3', 'day_4', 'day_5', 'day_6',
         'action_promote', 'action_discount', 'action_remove',
         'reason_top', 'reason_discount', 'reason_remove', 'reason_weekend', 'default_item',
         'default_daily_special', 'default_top_seller', 'default_weekend_promo',
         'post_daily_special', 'post_top_seller', 'post_weekend_promo',
         'prompt_daily_special', 'prompt_top_seller', 'prompt_weekend_promo']) AS text_key
), wanted AS (
    SELECT text_key, unnest(['en', 'sr']) AS lang FROM text_keys
)
SELECT k.lang, map(list(k.text_key), list(coalesce(own.wording, english.wording, k.text_key))) AS words
FROM wanted k
LEFT JOIN wordings own ON own.text_key = k.text_key AND own.lang = k.lang
LEFT JOIN wordings english ON english.text_key = k.text_key AND english.lang = 'en'
GROUP BY k.lang
