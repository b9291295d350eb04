-- uses: recommendations
SELECT * FROM recommendations WHERE rule = 'discount'
