WITH moments AS (
    SELECT store_id, till_id, exported_at, count(*) AS n,
           exported_at > lag(exported_at) OVER (PARTITION BY store_id, till_id ORDER BY exported_at)
                         + INTERVAL 48 HOUR AS is_start
    FROM till_rows
    GROUP BY store_id, till_id, exported_at
)
SELECT store_id, till_id, min(exported_at) AS first_export, max(exported_at) AS last_export,
       sum(n)::BIGINT AS row_count
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY store_id, till_id ORDER BY exported_at) AS spell
      FROM moments)
GROUP BY store_id, till_id, spell
