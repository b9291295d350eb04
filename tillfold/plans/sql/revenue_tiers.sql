-- uses: item_performance
SELECT store_id, item_name, position::BIGINT AS position,
       position <= greatest(1, n // 3) AS is_top, position > n - greatest(1, n // 3) AS is_bottom
FROM (SELECT *, count(*) OVER (PARTITION BY store_id) AS n FROM item_performance)
