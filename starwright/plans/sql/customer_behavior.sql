-- uses: dim_customers, fact_sales
-- Per dimension customer: orders, products, sales, quantity and order date range.
SELECT c.customer_key, c.customer_id,
    count(DISTINCT f.order_number) AS order_count,
    count(DISTINCT f.product_key) AS product_count,
    CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
    CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity,
    min(f.order_date) AS first_order_date,
    max(f.order_date) AS last_order_date
FROM dim_customers c LEFT JOIN fact_sales f ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.customer_id
