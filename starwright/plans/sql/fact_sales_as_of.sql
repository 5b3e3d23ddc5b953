-- uses: silver_sales, product_history, dim_customers
-- Sales lines with the product version valid on the order date.
SELECT
    p.product_key,
    c.customer_key,
    s.sls_ord_num AS order_number,
    s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date,
    s.sls_due_dt AS due_date,
    s.sls_price AS price,
    s.sls_sales AS sales_amount,
    s.sls_quantity AS quantity,
    p.product_cost
FROM silver_sales s
LEFT JOIN product_history p
    ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
   AND p.start_date <= s.sls_order_dt
   AND (p.end_date IS NULL OR s.sls_order_dt <= p.end_date)
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
