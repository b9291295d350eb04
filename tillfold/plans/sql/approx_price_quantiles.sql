-- uses: item_sales
SELECT item_name, count(*) AS row_count, min(unit_price) AS min_price,
       list_sort(list(unit_price))[(count(*) + 9) // 10] AS p10,
       list_sort(list(unit_price))[(5 * count(*) + 9) // 10] AS p50,
       list_sort(list(unit_price))[(9 * count(*) + 9) // 10] AS p90,
       max(unit_price) AS max_price
FROM item_sales
WHERE unit_price > 0
GROUP BY item_name
