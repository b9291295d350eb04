-- uses: typed_rows
WITH tried AS (
    SELECT *, trim(raw_date, ' ') AS t,
           CASE WHEN regexp_full_match(t, '\d\d\.\d\d\.\d{4}') THEN 'dd.MM.yyyy'
                WHEN regexp_full_match(t, '\d\d\.\d\d\.\d{4}\.') THEN 'dd.MM.yyyy.'
                WHEN regexp_full_match(t, '\d{4}/\d\d/\d\d') THEN 'yyyy/MM/dd' END AS layout,
           CASE WHEN layout LIKE 'dd%' THEN t[7:10] || '-' || t[4:5] || '-' || t[1:2]
                WHEN layout LIKE 'yyyy%' THEN replace(t, '/', '-') END AS iso,
           CASE WHEN iso NOT LIKE '0000%' THEN try_cast(iso AS DATE) END AS found
    FROM typed_rows
    WHERE sale_date IS NULL
)
SELECT export_id, line_no, store_id, raw_date,
       CASE WHEN found IS NOT NULL THEN layout END AS matched_format, found AS sale_date, revenue
FROM tried
