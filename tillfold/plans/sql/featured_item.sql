-- uses: social_content
SELECT store_id, c.item_name, revenue
FROM social_content c JOIN post_picks USING (store_id, content_type)
WHERE content_type = 'daily_special'
