-- uses: advice_texts, best_worst_items
WITH audience AS (
    SELECT * FROM (SELECT DISTINCT store_id, unnest(['en', 'sr']) AS lang FROM load_sales)
    JOIN wording_maps USING (lang)
), headings AS (
    SELECT *, unnest([1, 2, 3, 4]) AS section,
           unnest(['best_items', 'worst_items', 'categories', 'advice']) AS heading
    FROM audience
), entries (store_id, section, seq, name, width, total_revenue, note) AS (
    SELECT store_id, CASE list_name WHEN 'best' THEN 1 ELSE 2 END, position, item_name, 25,
           total_revenue, total_quantity || ' sold'
    FROM best_worst_items
    UNION ALL
    SELECT store_id, 3, position, category, 20, total_revenue, printf('%.1f%%', revenue_pct)
    FROM category_revenue
)
SELECT store_id, lang, 0 AS section, unnest([-2, -1, 0]) AS seq,
       unnest([repeat('=', 55), '  ' || words['menu_title'], repeat('=', 55)]) AS line
FROM audience
UNION ALL
SELECT store_id, lang, section, unnest([-2, -1, 0]),
       unnest(['', '  ' || words[heading], '  ' || repeat('-', 40)])
FROM headings
UNION ALL
SELECT store_id, lang, section, seq,
       '  ' || name || repeat(' ', greatest(0, width - length(name)))
       || ' €' || repeat(' ', greatest(0, 8 - length(money))) || money || '  (' || note || ')'
FROM entries JOIN money_labels USING (total_revenue) JOIN audience USING (store_id)
UNION ALL
SELECT store_id, lang, 4, seq, '  ' || line FROM advice_texts
UNION ALL
SELECT store_id, lang, 5, 0, repeat('=', 55) FROM audience
