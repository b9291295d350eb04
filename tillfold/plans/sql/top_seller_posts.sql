-- uses: social_content
SELECT store_id, lang, item_name, text FROM social_content WHERE content_type = 'top_seller'
