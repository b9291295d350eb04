-- uses: weekly_report_text, menu_report_text
SELECT store_id, 'weekly_report' AS output_name, lang, text FROM weekly_report_text
UNION ALL
SELECT store_id, 'menu_analysis', lang, text FROM menu_report_text
