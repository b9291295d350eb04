-- uses: stream_daily_totals
WITH days AS (
    SELECT d.store_id, d.sale_date, d.total_revenue AS revenue,
           median(2 * o.total_revenue) AS twice_usual, count(*)::INT AS history_days
    FROM stream_daily_totals d
    JOIN stream_daily_totals o
      ON o.store_id = d.store_id AND d.sale_date - o.sale_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
)
SELECT store_id, sale_date, revenue, twice_usual::DOUBLE / 2 AS usual_revenue, history_days,
       CASE WHEN 2 * revenue > twice_usual THEN 'high' ELSE 'low' END AS direction
FROM days
WHERE history_days >= 3 AND twice_usual > 0 AND 4 * revenue NOT BETWEEN twice_usual AND 3 * twice_usual
