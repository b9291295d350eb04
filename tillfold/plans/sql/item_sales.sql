-- uses: load_sales
SELECT *, (isodow(sale_date) - 1)::INT AS weekday FROM load_sales WHERE item_name IS NOT NULL
