-- uses: stream_daily_totals
SELECT d.store_id, d.sale_date, d.total_revenue AS day_revenue,
       sum(o.total_revenue) FILTER (d.sale_date - o.sale_date < 7) AS week_revenue,
       (sum(o.total_quantity) FILTER (d.sale_date - o.sale_date < 7))::BIGINT AS week_qty,
       coalesce(sum(o.total_revenue) FILTER (d.sale_date - o.sale_date >= 7), 0) AS previous_revenue,
       week_revenue::DOUBLE / count(*) FILTER (d.sale_date - o.sale_date < 7) AS avg_daily,
       CASE WHEN previous_revenue > 0
            THEN (week_revenue - previous_revenue)::DOUBLE / previous_revenue::DOUBLE * 100
            ELSE 0 END AS wow_change
FROM stream_daily_totals d
JOIN stream_daily_totals o ON o.store_id = d.store_id AND d.sale_date - o.sale_date BETWEEN 0 AND 13
GROUP BY d.store_id, d.sale_date, d.total_revenue
