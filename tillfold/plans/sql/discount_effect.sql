-- uses: price_spells
SELECT b.store_id, b.item_name, b.valid_from AS cut_date, a.price AS old_price, b.price AS new_price,
       a.units / a.days_sold AS units_before, b.units / b.days_sold AS units_after,
       a.revenue::DOUBLE / a.days_sold AS revenue_before, b.revenue::DOUBLE / b.days_sold AS revenue_after
FROM price_spells b
ASOF JOIN price_spells a
    ON a.store_id = b.store_id AND a.item_name = b.item_name AND b.valid_from > a.valid_from
WHERE b.price::DECIMAL(30,4) <= 0.9 * a.price::DECIMAL(30,4) AND a.days_sold >= 3 AND b.days_sold >= 3
