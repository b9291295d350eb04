-- uses: split_weeks
SELECT *, (row_number() OVER (PARTITION BY store_id ORDER BY revenue, item_name))::INT AS position
FROM (SELECT store_id, item_name, sum(revenue) AS revenue
      FROM split_weeks WHERE period = 'current' AND item_name IS NOT NULL GROUP BY ALL)
