-- uses: silver_sales
-- One row per order number with counts, totals and earliest dates.
SELECT sls_ord_num,
    count(*) AS line_count,
    count(DISTINCT upper(rtrim(sls_prd_key))) AS product_count,
    CAST(sum(sls_sales) AS BIGINT) AS total_sales,
    CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
    count(DISTINCT sls_cust_id) AS customer_count,
    min(sls_cust_id) AS sls_cust_id,
    min(sls_order_dt) AS order_date,
    min(sls_ship_dt) AS ship_date,
    min(sls_due_dt) AS due_date
FROM silver_sales GROUP BY sls_ord_num
