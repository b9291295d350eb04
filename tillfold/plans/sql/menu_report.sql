-- uses: menu_report_text
SELECT store_id, lang, coalesce(text, 'No data available for menu analysis.') AS text
FROM store_languages LEFT JOIN menu_report_text USING (store_id, lang)
