-- Raw sales lines whose cleaned amount or price differs from the raw value.
SELECT * FROM (
    SELECT sls_ord_num, sls_prd_key, sls_sales AS raw_sales, sls_quantity AS raw_quantity, sls_price AS raw_price,
        CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
             THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS clean_sales,
        CASE WHEN sls_price IS NULL OR sls_price <= 0
             THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS clean_price
    FROM crm_sales_details
) repaired
WHERE clean_sales IS DISTINCT FROM raw_sales OR clean_price IS DISTINCT FROM raw_price
