-- uses: fact_sales
-- Monthly sales, quantity, orders and customers with running total and month-on-month change.
SELECT order_month, total_sales, total_quantity, order_count, customer_count,
    CAST(sum(total_sales) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_sales,
    CAST(total_sales - lag(total_sales) OVER (ORDER BY order_month) AS BIGINT) AS sales_change
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
        CAST(sum(sales_amount) AS BIGINT) AS total_sales,
        CAST(sum(quantity) AS BIGINT) AS total_quantity,
        count(DISTINCT order_number) AS order_count,
        count(DISTINCT customer_key) AS customer_count
    FROM fact_sales WHERE order_date IS NOT NULL
    GROUP BY 1
) monthly
