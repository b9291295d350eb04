-- uses: store_posts
SELECT store_id, content_type, lang, item_name, text FROM store_posts
