-- uses: write_reports, write_posts
SELECT * FROM write_reports UNION ALL SELECT * FROM write_posts
