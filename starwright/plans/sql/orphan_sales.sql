-- uses: silver_sales, dim_products, dim_customers
-- Silver sales lines with no current product or no customer.
SELECT * FROM (
    SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_sales,
        NOT EXISTS (SELECT 1 FROM dim_products p WHERE upper(rtrim(p.product_number)) = upper(rtrim(s.sls_prd_key))) AS missing_product,
        NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id) AS missing_customer
    FROM silver_sales s
) flagged
WHERE missing_product OR missing_customer
