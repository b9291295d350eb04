-- uses: typed_rows
SELECT raw_price AS as_written, unit_price, count(*) AS row_count FROM typed_rows GROUP BY ALL
