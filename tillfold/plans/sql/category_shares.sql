-- uses: aged_sales
-- Category sums over all dates and over the latest week, with shares rounded half to even.
WITH sums AS (
    SELECT scope, store_id, category, sum(revenue) AS revenue, sum(quantity)::BIGINT AS quantity,
           count(DISTINCT item_name) AS item_count
    FROM (SELECT 'all' AS scope, * FROM aged_sales
          UNION ALL SELECT 'week', * FROM aged_sales WHERE store_age < 7)
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT *, abs(revenue * 10000)::HUGEINT * 1000 AS n,
       (sum(revenue) OVER (PARTITION BY scope, store_id) * 10000)::HUGEINT AS d,
       CASE WHEN d > 0 THEN sign(revenue) * (n // d + (2 * (n % d) + n // d % 2 > d)::INT) / 10
            ELSE 0 END::DOUBLE AS revenue_pct
FROM sums
