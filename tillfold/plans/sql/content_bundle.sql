-- uses: social_content
SELECT * FROM social_content
