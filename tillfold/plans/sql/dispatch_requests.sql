-- uses: checked_requests, load_sales
SELECT request_id, store_id, lang, status,
       CASE WHEN status != 'accepted' THEN '' ELSE concat_ws(',',
           CASE WHEN command IN ('report', 'all') AND EXISTS (
                    FROM load_sales s
                    WHERE s.store_id = r.store_id
                      AND (last_day IS NULL OR last_day - sale_date BETWEEN 0 AND 6))
                THEN 'weekly_report' END,
           CASE WHEN command IN ('menu', 'all') AND store_id IN (SELECT store_id FROM load_sales)
                THEN 'menu_analysis' END,
           CASE WHEN command IN ('social', 'all')
                THEN 'social_daily_special,social_top_seller,social_weekend_promo' END) END AS outputs
FROM checked_requests r
