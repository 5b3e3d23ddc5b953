-- uses: silver_sales, silver_demographics, silver_locations, dim_products, dim_customers, fact_sales, orphan_sales
-- Rows each cleansing rule repairs, duplicate keys, orphans and multiplied fact rows.
SELECT 'crm_cust_info' AS table_name, 'null_id' AS rule, count(*) FILTER (WHERE cst_id IS NULL) AS failing_rows FROM crm_cust_info
UNION ALL SELECT 'crm_cust_info', 'duplicate_id', count(cst_id) - count(DISTINCT cst_id) FROM crm_cust_info
UNION ALL SELECT 'crm_prd_info', 'null_cost', count(*) FILTER (WHERE prd_cost IS NULL) FROM crm_prd_info
UNION ALL SELECT 'crm_prd_info', 'end_before_start', count(*) FILTER (WHERE prd_end_dt < prd_start_dt) FROM crm_prd_info
UNION ALL SELECT 'crm_prd_info', 'no_category', count(*) FILTER (WHERE category IS NULL) FROM dim_products
UNION ALL SELECT 'crm_sales_details', 'bad_order_date', count(*) FILTER (WHERE sls_order_dt IS NOT NULL AND NOT coalesce(sls_order_dt <> 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
    AND try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') IS NOT NULL, false)) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'bad_ship_date', count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND NOT coalesce(sls_ship_dt <> 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
    AND try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') IS NOT NULL, false)) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'bad_due_date', count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND NOT coalesce(sls_due_dt <> 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
    AND try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') IS NOT NULL, false)) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'sales_repaired', count(*) FILTER (WHERE sls_sales IS NULL OR sls_sales IS DISTINCT FROM
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price) THEN sls_quantity * abs(sls_price) ELSE sls_sales END) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'price_repaired', count(*) FILTER (WHERE sls_price IS NULL OR sls_price <= 0) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'zero_price_positive_sales', count(*) FILTER (WHERE sls_price = 0 AND sls_sales > 0) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'negative_price_null_sales', count(*) FILTER (WHERE sls_price < 0 AND sls_sales IS NULL) FROM crm_sales_details
UNION ALL SELECT 'crm_sales_details', 'orphan_product', count(*) FILTER (WHERE missing_product) FROM orphan_sales
UNION ALL SELECT 'crm_sales_details', 'orphan_customer', count(*) FILTER (WHERE missing_customer) FROM orphan_sales
UNION ALL SELECT 'erp_cust_az12', 'future_birthdate', count(*) FILTER (WHERE bdate > DATE '2025-01-01') FROM erp_cust_az12
UNION ALL SELECT 'erp_cust_az12', 'duplicate_cid', count(cid) - count(DISTINCT upper(rtrim(cid))) FROM silver_demographics
UNION ALL SELECT 'erp_loc_a101', 'duplicate_cid', count(cid) - count(DISTINCT upper(rtrim(cid))) FROM silver_locations
UNION ALL SELECT 'fact_sales', 'multiplied_rows', (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM silver_sales)
