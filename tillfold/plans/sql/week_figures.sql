-- uses: aged_sales, checked_requests
-- The figures of every week that any plan asks for. A null store_id is the whole chain.
WITH weeks AS (
    SELECT store_id, store_latest AS week_end FROM aged_sales
    UNION SELECT store_id, block_end FROM aged_sales
    UNION SELECT store_id, last_day FROM checked_requests
), week_rows AS (
    SELECT store_id, week_end, sale_date, item_name, quantity, revenue
    FROM weeks JOIN load_sales USING (store_id)
    WHERE week_end - sale_date BETWEEN 0 AND 13
    UNION ALL
    SELECT NULL, chain_latest, sale_date, item_name, quantity, revenue
    FROM aged_sales
    WHERE chain_age < 14
), marked AS (
    SELECT *, week_end - sale_date < 7 AS is_current, {'id': store_id, 'day': week_end} AS week
    FROM week_rows
), totals AS (
    SELECT week, store_id, week_end,
           sum(revenue) FILTER (is_current) AS total_revenue,
           coalesce(sum(revenue) FILTER (NOT is_current), 0) AS previous_revenue,
           (sum(quantity) FILTER (is_current))::BIGINT AS total_qty,
           (count(DISTINCT sale_date) FILTER (is_current))::INT AS trading_days,
           min(sale_date) FILTER (is_current) AS start_date,
           max(sale_date) FILTER (is_current) AS end_date
    FROM marked
    GROUP BY ALL
    HAVING bool_or(is_current)
), items AS (
    SELECT week, item_name,
           (sum(revenue) FILTER (is_current) * 10000)::HUGEINT AS now,
           (sum(revenue) FILTER (NOT is_current) * 10000)::HUGEINT AS was,
           CASE WHEN was > 0 THEN (coalesce(now, 0) - was)::DOUBLE / was::DOUBLE ELSE 0 END AS growth
    FROM marked
    WHERE item_name IS NOT NULL
    GROUP BY week, item_name
), picks AS (
    SELECT week,
           first(item_name ORDER BY now DESC, item_name) FILTER (now IS NOT NULL) AS best,
           first(item_name ORDER BY now, item_name) FILTER (now IS NOT NULL) AS worst,
           first({'name': item_name, 'now': coalesce(now, 0), 'was': was, 'growth': growth}
                 ORDER BY growth DESC, item_name) AS star
    FROM items
    GROUP BY week
)
SELECT store_id, week_end, total_revenue, total_qty,
       total_revenue::DOUBLE / trading_days AS avg_daily,
       CASE WHEN previous_revenue > 0
            THEN (total_revenue - previous_revenue)::DOUBLE / previous_revenue::DOUBLE * 100
            ELSE 0 END AS wow_change,
       coalesce(best, 'N/A') AS top_seller, coalesce(worst, 'N/A') AS slow_mover,
       coalesce(star.name, 'N/A') AS rising_star, coalesce(star.growth * 100, 0) AS rising_star_pct,
       start_date, end_date,
       {'previous_revenue': previous_revenue, 'trading_days': trading_days, 'star': star} AS detail
FROM totals LEFT JOIN picks USING (week)
