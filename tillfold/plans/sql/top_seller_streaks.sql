-- uses: aged_sales
WITH tops AS (
    SELECT store_id, block_end, item_name, sum(revenue) AS earned
    FROM aged_sales
    WHERE item_name IS NOT NULL
    GROUP BY store_id, block_end, item_name
    QUALIFY row_number() OVER (PARTITION BY store_id, block_end ORDER BY earned DESC, item_name) = 1
), starts AS (
    SELECT *, (lag(item_name) OVER weeks = item_name AND lag(block_end) OVER weeks = block_end - 7)
              IS NOT TRUE AS is_start
    FROM tops
    WINDOW weeks AS (PARTITION BY store_id ORDER BY block_end)
)
SELECT store_id, min(block_end) AS first_week_end, max(block_end) AS last_week_end, item_name,
       count(*)::INT AS weeks, sum(earned) AS revenue
FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY store_id ORDER BY block_end) AS run FROM starts)
GROUP BY store_id, item_name, run
