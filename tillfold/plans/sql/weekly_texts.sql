-- uses: week_labels, wording_maps
WITH addressed AS (
    SELECT f.*, l.* EXCLUDE (store_id, week_end), words, list_transform(
               ['total_revenue', 'total_qty', 'avg_daily', 'top_seller', 'slow_mover', 'rising_star'],
               lambda k: '  ' || words[k] || repeat('.', greatest(0, 30 - length(words[k]))) || ' ') AS lead
    FROM (SELECT *, unnest(['en', 'sr']) AS lang FROM week_figures) f
    JOIN week_labels l ON l.store_id IS NOT DISTINCT FROM f.store_id AND l.week_end = f.week_end
    JOIN wording_maps USING (lang)
)
SELECT store_id, week_end, lang, concat_ws(chr(10),
           repeat('=', 50),
           '  ' || words['weekly_title'],
           '  ' || strftime(start_date, '%b %d') || ' - ' || strftime(end_date, '%b %d, %Y'),
           repeat('=', 50),
           lead[1] || '€' || revenue_label || ' (' || change_label || ' WoW)',
           lead[2] || total_qty,
           lead[3] || '€' || avg_daily_label,
           lead[4] || top_seller,
           lead[5] || slow_mover,
           lead[6] || rising_star || ' (' || star_label || ')',
           repeat('=', 50)) AS text
FROM addressed
