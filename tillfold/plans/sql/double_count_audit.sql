-- uses: merge_corrected_exports
WITH reported AS (SELECT store_id, count(*) AS n, sum(revenue) AS r FROM load_sales GROUP BY 1),
     once AS (SELECT store_id, count(*) AS n, sum(revenue) AS r FROM stream_drop_redeliveries GROUP BY 1),
     net AS (SELECT store_id, count(*) AS n, sum(revenue) AS r FROM merge_corrected_exports GROUP BY 1)
SELECT store_id, reported.r AS reported_revenue,
       reported.n - once.n AS repeated_rows, reported.r - once.r AS repeated_revenue,
       once.n - net.n AS superseded_rows, once.r - net.r AS superseded_revenue, net.r AS net_revenue
FROM reported JOIN once USING (store_id) JOIN net USING (store_id)
