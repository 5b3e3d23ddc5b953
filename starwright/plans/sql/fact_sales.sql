-- uses: silver_sales, dim_products, dim_customers
-- Sales lines with the keys of their current product and their customer.
SELECT
    p.product_key,
    c.customer_key,
    s.sls_ord_num AS order_number,
    s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date,
    s.sls_due_dt AS due_date,
    s.sls_price AS price,
    s.sls_sales AS sales_amount,
    s.sls_quantity AS quantity
FROM silver_sales s
LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
