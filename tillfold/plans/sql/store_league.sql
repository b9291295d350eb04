-- uses: aged_sales
WITH stores AS (
    SELECT store_id, sales_area, sum(revenue) AS earned,
           row_number() OVER (PARTITION BY sales_area ORDER BY earned DESC) AS in_area,
           row_number() OVER (ORDER BY earned DESC) AS in_chain
    FROM aged_sales LEFT JOIN outlets USING (store_id)
    WHERE chain_age < 7
    GROUP BY store_id, sales_area
)
SELECT store_id, sales_area, earned AS revenue,
       floor(avg(in_area) OVER (PARTITION BY sales_area, earned))::INT AS area_rank,
       floor(avg(in_chain) OVER (PARTITION BY earned))::INT AS chain_rank,
       median(earned::DOUBLE) OVER (PARTITION BY sales_area) AS area_median,
       CASE WHEN area_median > 0 THEN earned::DOUBLE / area_median END AS vs_median
FROM stores
