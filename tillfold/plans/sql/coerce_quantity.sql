-- uses: typed_rows
SELECT raw_quantity AS as_written, quantity, count(*) AS row_count FROM typed_rows GROUP BY ALL
