-- uses: recommendations, money_labels, wording_maps
WITH lifts AS (
    SELECT store_id, item_name, 10 * abs(weekend) AS n, abs(divisor) AS d,
           n // d + (2 * (n % d) + n // d % 2 > d)::INT AS tenths
    FROM item_lifts
), worded AS (
    SELECT store_id, seq, item_name, lang, words['action_' || action] AS label,
           array_to_string(list_transform(
               regexp_extract_all(words['reason_' || rule], '\{\w+\}|[^{]+|\{'),
               lambda piece: coalesce(CASE
                   WHEN piece = '{revenue}' THEN money
                   WHEN piece = '{sold}' THEN total_quantity::VARCHAR
                   WHEN piece = '{ratio}' AND rule = 'weekend' THEN tenths // 10 || '.' || tenths % 10
               END, piece)), '') AS reason
    FROM (SELECT *, unnest(['en', 'sr']) AS lang FROM recommendations)
    JOIN lifts USING (store_id, item_name)
    JOIN money_labels USING (total_revenue)
    JOIN wording_maps USING (lang)
)
SELECT *, '[' || label || '] ' || item_name || ': ' || reason AS line FROM worded
