-- uses: item_sales
SELECT DISTINCT item_name, replace(item_name, ' ', '') AS tag FROM item_sales
