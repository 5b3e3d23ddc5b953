-- uses: crm_cust_info, crm_prd_info, crm_sales_details, erp_loc_a101, erp_cust_az12, erp_px_cat_g1v2, silver_customers, silver_products, silver_sales, silver_locations, silver_demographics, silver_categories
-- Audit rows of a bronze and silver load of the delivery's lines, all succeeding.
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS rows_written, 'succeeded' AS status, CAST(NULL AS VARCHAR) AS error_class
UNION ALL SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, (SELECT count(*) FROM crm_prd_info) AS rows_written, 'succeeded' AS status, CAST(NULL AS VARCHAR) AS error_class
UNION ALL SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, (SELECT count(*) FROM crm_sales_details) AS rows_written, 'succeeded' AS status, CAST(NULL AS VARCHAR) AS error_class
UNION ALL SELECT 'bronze' AS layer, 'erp_loc_a101' AS table_name, (SELECT count(*) FROM erp_loc_a101) AS rows_written, 'succeeded' AS status, CAST(NULL AS VARCHAR) AS error_class
UNION ALL SELECT 'bronze' AS layer, 'erp_cust_az12' AS table_name, (SELECT count(*) FROM erp_cust_az12) AS rows_written, 'succeeded' AS status, CAST(NULL AS VARCHAR) AS error_class
UNION ALL SELECT 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, (SELECT count(*) FROM erp_px_cat_g1v2) AS rows_written, 'succeeded' AS status, CAST(NULL AS VARCHAR) AS error_class
UNION ALL SELECT 'silver', 'crm_cust_info', (SELECT count(*) FROM silver_customers), 'succeeded', NULL
UNION ALL SELECT 'silver', 'crm_prd_info', (SELECT count(*) FROM silver_products), 'succeeded', NULL
UNION ALL SELECT 'silver', 'crm_sales_details', (SELECT count(*) FROM silver_sales), 'succeeded', NULL
UNION ALL SELECT 'silver', 'erp_loc_a101', (SELECT count(*) FROM silver_locations), 'succeeded', NULL
UNION ALL SELECT 'silver', 'erp_cust_az12', (SELECT count(*) FROM silver_demographics), 'succeeded', NULL
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', (SELECT count(*) FROM silver_categories), 'succeeded', NULL
