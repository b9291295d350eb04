-- uses: coercion_audit
SELECT store_id, bad_dates, rows_kept FROM coercion_audit
