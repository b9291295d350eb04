-- uses: money_labels
SELECT store_id, item_name, item_name || repeat(' ', greatest(0, 25 - length(item_name))) AS name_label,
       repeat(' ', greatest(0, 8 - length(money))) || money AS revenue_label
FROM item_performance JOIN money_labels USING (total_revenue)
