-- uses: load_sales
SELECT * FROM load_sales
