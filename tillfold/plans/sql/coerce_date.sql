-- uses: typed_rows
SELECT raw_date AS as_written, sale_date, count(*) AS row_count FROM typed_rows GROUP BY ALL
