-- uses: load_sales
SELECT DISTINCT * EXCLUDE (remark) FROM load_sales
