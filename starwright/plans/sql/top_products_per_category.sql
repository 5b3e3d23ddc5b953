-- uses: product_performance
-- The five best-selling products of each category, ties kept.
SELECT product_key, product_number, category, total_sales, sales_rank
FROM product_performance WHERE sales_rank <= 5
