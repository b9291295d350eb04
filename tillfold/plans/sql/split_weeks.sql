-- uses: aged_sales
SELECT export_id, line_no, store_id, store_latest AS week_end,
       CASE WHEN store_age < 7 THEN 'current' ELSE 'previous' END AS period, sale_date,
       (isodow(sale_date) - 1)::INT AS weekday, isodow(sale_date) > 5 AS is_weekend,
       item_name, category, quantity, revenue
FROM aged_sales
WHERE store_age < 14
