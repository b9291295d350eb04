-- uses: daily_revenue, week_category_revenue, week_item_revenue, item_performance, weekday_heatmap, category_revenue, store_languages
WITH points AS (
    SELECT store_id, 'weekday_heatmap' AS chart, item_name AS point, weekday, day_name,
           quantity::DECIMAL(38,4) AS amount,
           ['Sales Heatmap: Items × Day of Week', 'Mapa Prodaje: Stavke × Dan u Nedelji'] AS titles
    FROM weekday_heatmap
    UNION ALL SELECT store_id, 'daily_revenue', date_label, NULL, NULL, revenue,
           ['Daily Revenue', 'Dnevni Prihod'] FROM daily_revenue
    UNION ALL SELECT store_id, 'week_category_revenue', category, NULL, NULL, revenue,
           ['Revenue by Category', 'Prihod po Kategoriji'] FROM week_category_revenue
    UNION ALL SELECT store_id, 'week_item_revenue', item_name, NULL, NULL, revenue,
           ['Top Items by Revenue', 'Top Stavke po Prihodu'] FROM week_item_revenue
    UNION ALL SELECT store_id, 'item_performance', item_name, NULL, NULL, total_revenue,
           ['Best Performers (Revenue)', 'Najbolji po Prihodu'] FROM item_performance
    UNION ALL SELECT store_id, 'category_revenue', category, NULL, NULL, total_revenue,
           ['Category Revenue Breakdown', 'Prihod po Kategoriji'] FROM category_revenue
)
SELECT store_id, chart, lang, titles[pick] AS title,
       CASE WHEN chart = 'daily_revenue' THEN ['Date', 'Datum'][pick] END AS point_axis,
       CASE WHEN chart = 'weekday_heatmap' THEN ['Quantity', 'Količina'][pick]
            WHEN chart NOT LIKE '%category%' THEN ['Revenue (€)', 'Prihod (€)'][pick] END AS amount_axis,
       point, weekday, day_name, amount
FROM points JOIN (SELECT *, if(lang = 'sr', 2, 1) AS pick FROM store_languages) USING (store_id)
