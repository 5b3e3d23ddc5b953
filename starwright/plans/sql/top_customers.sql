-- uses: customer_behavior
-- Customers ranked 100 or better by total sales, ties kept.
SELECT customer_key, customer_id, total_sales, order_count, sales_rank FROM (
    SELECT customer_key, customer_id, total_sales, order_count,
        CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
    FROM customer_behavior
) ranked WHERE sales_rank <= 100
