-- uses: store_posts
SELECT store_id, content_type, item_name, description FROM store_posts WHERE item_name IS NOT NULL
