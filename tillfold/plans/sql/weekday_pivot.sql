-- uses: weekday_cells
SELECT store_id, item_name,
       max(quantity) FILTER (weekday = 0) AS monday, max(quantity) FILTER (weekday = 1) AS tuesday,
       max(quantity) FILTER (weekday = 2) AS wednesday, max(quantity) FILTER (weekday = 3) AS thursday,
       max(quantity) FILTER (weekday = 4) AS friday, max(quantity) FILTER (weekday = 5) AS saturday,
       max(quantity) FILTER (weekday = 6) AS sunday
FROM weekday_cells
WHERE store_id IS NOT NULL
GROUP BY ALL
