-- uses: split_weeks
SELECT store_id, sale_date, strftime(sale_date, '%m-%d') AS date_label, sum(revenue) AS revenue,
       (row_number() OVER (PARTITION BY store_id ORDER BY sale_date))::INT AS position
FROM split_weeks
WHERE period = 'current'
GROUP BY store_id, sale_date
