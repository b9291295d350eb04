-- uses: stream_drop_redeliveries
SELECT *
FROM stream_drop_redeliveries
QUALIFY rank() OVER (
    PARTITION BY store_id, till_id, sale_date ORDER BY exported_at DESC, export_id DESC) = 1
