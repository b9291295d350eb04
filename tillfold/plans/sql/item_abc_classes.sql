-- uses: chain_item_performance
SELECT item_name, total_revenue, position, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN 5 * (so_far - total_revenue) < 4 * whole THEN 'A'
            WHEN 20 * (so_far - total_revenue) < 19 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, sum(total_revenue) OVER (ORDER BY position) AS so_far, sum(total_revenue) OVER () AS whole
      FROM chain_item_performance WHERE total_revenue > 0)
