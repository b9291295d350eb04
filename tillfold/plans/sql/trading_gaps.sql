-- uses: aged_sales
WITH gaps AS (
    SELECT store_id, chain_latest, sale_date + 1 AS gap_start,
           lead(sale_date, 1, chain_latest + 1) OVER (PARTITION BY store_id ORDER BY sale_date) - 1 AS gap_end,
           list(DISTINCT isodow(sale_date)) OVER (PARTITION BY store_id) AS weekdays
    FROM (SELECT DISTINCT store_id, sale_date, chain_latest FROM aged_sales)
)
SELECT store_id, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days,
       len(list_filter(range(gap_end - gap_start + 1),
                       lambda n: list_contains(weekdays, isodow(gap_start + n::INT))))::INT AS unexpected_days,
       gap_end = chain_latest AS ongoing
FROM gaps
WHERE gap_end >= gap_start
