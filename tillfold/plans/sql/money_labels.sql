-- uses: item_performance, category_revenue
-- Every item and category revenue with two decimals, halves to even.
SELECT total_revenue,
       abs(total_revenue * 10000)::HUGEINT AS n,
       n // 100 + (n % 100 + n // 100 % 2 > 50)::INT AS cents,
       CASE WHEN total_revenue < 0 THEN '-' ELSE '' END
           || cents // 100 || '.' || lpad((cents % 100)::VARCHAR, 2, '0') AS money
FROM (SELECT total_revenue FROM item_performance UNION SELECT total_revenue FROM category_revenue)
