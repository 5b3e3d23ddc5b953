-- uses: sales_wide
-- Sales, quantity and orders per customer country and order month.
SELECT country, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
    CAST(sum(sales_amount) AS BIGINT) AS total_sales,
    CAST(sum(quantity) AS BIGINT) AS total_quantity,
    count(DISTINCT order_number) AS order_count
FROM sales_wide WHERE order_date IS NOT NULL
GROUP BY 1, 2
