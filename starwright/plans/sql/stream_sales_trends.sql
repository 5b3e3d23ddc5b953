-- uses: silver_sales
-- Monthly lines, sales, quantity and orders of the cleaned sales lines.
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
    count(*) AS line_count,
    CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS total_sales,
    CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS total_quantity,
    count(DISTINCT sls_ord_num) AS order_count
FROM silver_sales WHERE sls_order_dt IS NOT NULL
GROUP BY 1
