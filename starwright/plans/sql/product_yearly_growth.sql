-- uses: fact_sales
-- Per product and year: sales, previous calendar year's sales and growth.
WITH yearly AS (
    SELECT product_key, CAST(year(order_date) AS INTEGER) AS order_year,
        CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales
    FROM fact_sales WHERE product_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
)
SELECT y.product_key, y.order_year, y.total_sales, p.total_sales AS prev_sales,
    CASE WHEN p.total_sales <> 0 THEN (y.total_sales - p.total_sales) / p.total_sales END AS growth
FROM yearly y LEFT JOIN yearly p ON p.product_key = y.product_key AND p.order_year = y.order_year - 1
