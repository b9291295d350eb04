-- uses: day_prices
WITH observed AS (
    SELECT *, price::DECIMAL(30,5) AS p, median(p) OVER (PARTITION BY store_id, item_name) AS middle
    FROM day_prices
    QUALIFY p <= 3 * middle AND 3 * p >= middle
), centred AS (
    SELECT item_name, ln(price) - avg(ln(price)) OVER pair AS x, ln(units) - avg(ln(units)) OVER pair AS y,
           min(price) OVER pair < max(price) OVER pair AS varies
    FROM observed
    WINDOW pair AS (PARTITION BY store_id, item_name)
)
SELECT item_name, count(*) AS observations,
       CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY item_name
