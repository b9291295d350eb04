-- uses: item_lifts
SELECT store_id, item_name, weekend::DOUBLE / 60 AS weekend_avg, workday::DOUBLE / 60 AS weekday_avg, ratio
FROM item_lifts
WHERE store_id IS NOT NULL
