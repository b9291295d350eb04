SELECT store_id, CASE WHEN lang = 'sr' THEN 'sr' ELSE 'en' END AS lang
FROM (SELECT store_id FROM outlets UNION SELECT store_id FROM till_rows)
LEFT JOIN outlets USING (store_id)
