-- uses: price_spells
SELECT store_id, item_name, valid_from, last_sold, lead(valid_from) OVER spells AS valid_until,
       price AS unit_price, lag(price) OVER spells AS previous_price, days_sold, units AS total_quantity
FROM price_spells
WINDOW spells AS (PARTITION BY store_id, item_name ORDER BY valid_from)
