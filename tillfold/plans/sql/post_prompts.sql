-- uses: store_posts
SELECT store_id, content_type, lang, item_name, prompt FROM store_posts WHERE item_name IS NOT NULL
