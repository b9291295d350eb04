-- uses: worded_posts
SELECT * FROM worded_posts SEMI JOIN store_languages USING (store_id, lang) WHERE scope = 'store'
