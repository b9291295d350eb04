-- uses: social_content
SELECT store_id, 'social_' || content_type AS output_name, lang, text FROM social_content
