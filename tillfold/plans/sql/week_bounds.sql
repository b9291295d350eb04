-- uses: load_sales
SELECT store_id, max(sale_date) AS week_end, week_end - 6 AS week_start,
       week_end - 7 AS previous_end, week_end - 13 AS previous_start
FROM load_sales
GROUP BY store_id
