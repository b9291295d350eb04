-- uses: week_figures
-- The report's four numbers as exact fractions, rounded half to even.
WITH amounts AS (
    SELECT store_id, week_end, (total_revenue * 10000)::HUGEINT AS now,
           (detail.previous_revenue * 10000)::HUGEINT AS was, detail.trading_days, detail.star
    FROM week_figures
), fractions (store_id, week_end, figure, above, d) AS (
    SELECT store_id, week_end, 'revenue', now, 100::HUGEINT FROM amounts
    UNION ALL SELECT store_id, week_end, 'daily', now, 100 * trading_days FROM amounts
    UNION ALL SELECT store_id, week_end, 'change', 1000 * (now - was), was FROM amounts WHERE was > 0
    UNION ALL SELECT store_id, week_end, 'star', 100 * (star.now - star.was), star.was
              FROM amounts WHERE star.was > 0
), labels AS (
    SELECT *, abs(above) AS n, n // d + (2 * (n % d) + n // d % 2 > d)::INT AS r,
           CASE WHEN above < 0 THEN '-' WHEN figure IN ('change', 'star') THEN '+' ELSE '' END
           || CASE figure
                  WHEN 'star' THEN r || '%'
                  WHEN 'change' THEN r // 10 || '.' || r % 10 || '%'
                  ELSE reverse(rtrim(regexp_replace(reverse((r // 100)::VARCHAR), '(...)', '\1,', 'g'), ','))
                       || '.' || lpad((r % 100)::VARCHAR, 2, '0') END AS label
    FROM fractions
)
SELECT store_id, week_end,
       max(label) FILTER (figure = 'revenue') AS revenue_label,
       max(label) FILTER (figure = 'daily') AS avg_daily_label,
       coalesce(max(label) FILTER (figure = 'change'), '+0.0%') AS change_label,
       coalesce(max(label) FILTER (figure = 'star'), '+0%') AS star_label
FROM labels
GROUP BY ALL
