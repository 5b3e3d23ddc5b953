-- uses: silver_sales, fact_sales
SELECT
    s.order_month, s.source_lines, r.source_sales,
    s.clean_sales - r.source_sales AS repair_effect,
    s.clean_sales - d.once_sales AS repeated_sales,
    f.fact_rows,
    f.fact_sales - s.clean_sales AS multiplied_sales,
    f.fact_sales, f.unmatched_sales
FROM (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS source_lines, coalesce(sum(sls_sales), 0)::BIGINT AS clean_sales
    FROM silver_sales GROUP BY 1
) s
JOIN (
    SELECT
        CASE WHEN length(sls_order_dt::VARCHAR) = 8 THEN date_trunc('month', try_strptime(sls_order_dt::VARCHAR, '%Y%m%d'))::DATE END AS order_month,
        coalesce(sum(sls_sales), 0)::BIGINT AS source_sales
    FROM crm_sales_details GROUP BY 1
) r ON s.order_month IS NOT DISTINCT FROM r.order_month
JOIN (
    SELECT
        CASE WHEN length(sls_order_dt::VARCHAR) = 8 THEN date_trunc('month', try_strptime(sls_order_dt::VARCHAR, '%Y%m%d'))::DATE END AS order_month,
        coalesce(sum(CASE
            WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price) THEN sls_quantity * abs(sls_price)
            ELSE sls_sales END), 0)::BIGINT AS once_sales
    FROM (SELECT DISTINCT * FROM crm_sales_details) GROUP BY 1
) d ON s.order_month IS NOT DISTINCT FROM d.order_month
JOIN (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month, count(*) AS fact_rows,
        coalesce(sum(sales_amount), 0)::BIGINT AS fact_sales,
        coalesce(sum(sales_amount) FILTER (WHERE product_key IS NULL OR customer_key IS NULL), 0)::BIGINT AS unmatched_sales
    FROM fact_sales GROUP BY 1
) f ON s.order_month IS NOT DISTINCT FROM f.order_month
