WITH parsed AS (
    SELECT *,
           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number,
           ['', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN',
            '-NaN', 'nan', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS missing,
           CASE WHEN regexp_full_match(trim(quantity, ' '), number)
                THEN try_cast(trim(quantity, ' ') AS DECIMAL(38,24)) END AS exact_quantity,
           CASE WHEN regexp_full_match(trim(unit_price, ' '), number)
                THEN try_cast(try_cast(trim(unit_price, ' ') AS DECIMAL(38,20)) AS DECIMAL(18,4))
           END AS exact_price
    FROM till_rows
), typed AS (
    SELECT export_id, line_no, store_id, till_id, exported_at,
           CASE WHEN regexp_full_match(trim(sale_date, ' '),
                         '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                 AND trim(sale_date, ' ') NOT LIKE '0000%'
                THEN try_cast(left(trim(sale_date, ' '), 10) AS DATE) END AS sale_date,
           CASE WHEN NOT list_contains(missing, item_name) THEN item_name END AS item_name,
           CASE WHEN NOT list_contains(missing, category) THEN category END AS category,
           coalesce(trunc(exact_quantity), 0)::BIGINT AS quantity,
           coalesce(exact_price, 0)::DECIMAL(18,4) AS unit_price,
           remark, parsed.sale_date AS raw_date, parsed.quantity AS raw_quantity,
           parsed.unit_price AS raw_price, exact_quantity, exact_price
    FROM parsed
)
SELECT *, quantity::DECIMAL(20,0) * unit_price AS revenue FROM typed
