-- uses: typed_rows
SELECT store_id, count(*) AS rows_read,
       count(*) FILTER (NOT kept) AS bad_dates,
       count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (kept AND exact_quantity IS NULL) AS zeroed_quantities,
       count(*) FILTER (kept AND exact_price IS NULL) AS zeroed_prices,
       count(*) FILTER (kept AND exact_quantity % 1 != 0) AS truncated_quantities,
       count(*) FILTER (kept AND revenue < 0) AS negative_rows,
       count(*) FILTER (kept AND item_name IS NULL) AS null_items,
       count(*) FILTER (kept AND category IS NULL) AS null_categories
FROM (SELECT *, sale_date IS NOT NULL AS kept FROM typed_rows)
GROUP BY store_id
