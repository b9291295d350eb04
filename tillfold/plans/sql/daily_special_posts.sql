-- uses: worded_posts
SELECT item_name, lang, tag, description, text FROM worded_posts WHERE scope = 'catalogue'
