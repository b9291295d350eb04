-- uses: load_sales
SELECT *,
       max(sale_date) OVER (PARTITION BY store_id) AS store_latest,
       max(sale_date) OVER () AS chain_latest,
       store_latest - sale_date AS store_age,
       chain_latest - sale_date AS chain_age,
       sale_date + (chain_age % 7)::INT AS block_end
FROM load_sales
