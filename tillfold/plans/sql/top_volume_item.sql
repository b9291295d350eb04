-- uses: post_picks
SELECT store_id, item_name, sold FROM post_picks WHERE content_type = 'top_seller'
