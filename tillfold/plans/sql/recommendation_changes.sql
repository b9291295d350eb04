-- uses: aged_sales
WITH items AS (
    SELECT store_id, store_age < 28 AS is_current, item_name,
           sum(revenue) AS revenue, sum(quantity)::BIGINT AS units
    FROM aged_sales
    WHERE store_age < 56 AND item_name IS NOT NULL
    GROUP BY ALL
), advised AS (
    SELECT *, count(*) OVER menu AS n, greatest(1, n // 3) AS k,
           row_number() OVER (menu ORDER BY revenue DESC, item_name) AS place,
           median(units) OVER menu AS middle,
           CASE WHEN place <= k THEN 'promote'
                WHEN place > n - k AND units < middle / 2 THEN 'remove'
                WHEN place > n - k THEN 'discount'
                ELSE 'keep' END AS advice
    FROM items
    WINDOW menu AS (PARTITION BY store_id, is_current)
)
SELECT store_id, item_name,
       coalesce(p.advice, 'absent') AS previous_advice, coalesce(c.advice, 'absent') AS current_advice,
       coalesce(p.revenue, 0) AS previous_revenue, coalesce(c.revenue, 0) AS current_revenue
FROM (FROM advised WHERE NOT is_current) p
FULL JOIN (FROM advised WHERE is_current) c USING (store_id, item_name)
WHERE previous_advice != current_advice
