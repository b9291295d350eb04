-- uses: load_sales, store_languages, wording_maps
SELECT store_id, sale_date, lang, (isodow(sale_date) - 1)::INT AS weekday, weekday > 4 AS is_weekend,
       words['day_' || weekday] AS day_name
FROM (SELECT DISTINCT store_id, sale_date FROM load_sales)
JOIN store_languages USING (store_id)
JOIN wording_maps USING (lang)
