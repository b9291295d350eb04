-- uses: weekly_report_text
SELECT store_id, lang, coalesce(text, 'No data found for the specified week.') AS text
FROM store_languages LEFT JOIN weekly_report_text USING (store_id, lang)
