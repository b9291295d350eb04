-- uses: weekday_cells
-- Sixtieths keep the mean of up to five cells a whole number.
SELECT store_id, item_name,
       60 * sum(quantity) FILTER (weekday > 4) // nullif(count(*) FILTER (weekday > 4), 0) AS weekend,
       60 * sum(quantity) FILTER (weekday < 5) // nullif(count(*) FILTER (weekday < 5), 0) AS workday,
       CASE WHEN workday = 0 THEN 60 ELSE workday END AS divisor,
       weekend::DOUBLE / divisor::DOUBLE AS ratio
FROM weekday_cells
GROUP BY store_id, item_name
