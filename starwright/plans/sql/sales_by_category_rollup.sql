-- uses: sales_wide
-- Yearly sales by category and subcategory with subtotals and a grand total.
SELECT order_year, category, subcategory,
    CAST(CASE grouping(order_year, category, subcategory) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
    CAST(sum(sales_amount) AS BIGINT) AS total_sales,
    CAST(sum(quantity) AS BIGINT) AS total_quantity,
    count(*) AS line_count
FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, category, subcategory, sales_amount, quantity FROM sales_wide) w
GROUP BY ROLLUP (order_year, category, subcategory)
