-- uses: crm_cust_info, crm_prd_info, crm_sales_details, erp_loc_a101, erp_cust_az12, erp_px_cat_g1v2, silver_customers, silver_products, silver_sales, silver_locations, silver_demographics, silver_categories, dim_customers, dim_products, fact_sales
-- Row counts of the fifteen tables a refresh of the delivery's lines writes.
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, (SELECT count(*) FROM crm_prd_info) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, (SELECT count(*) FROM crm_sales_details) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'erp_loc_a101' AS table_name, (SELECT count(*) FROM erp_loc_a101) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'erp_cust_az12' AS table_name, (SELECT count(*) FROM erp_cust_az12) AS row_count
UNION ALL SELECT 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, (SELECT count(*) FROM erp_px_cat_g1v2) AS row_count
UNION ALL SELECT 'silver', 'crm_cust_info', (SELECT count(*) FROM silver_customers)
UNION ALL SELECT 'silver', 'crm_prd_info', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'silver', 'crm_sales_details', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'silver', 'erp_loc_a101', (SELECT count(*) FROM silver_locations)
UNION ALL SELECT 'silver', 'erp_cust_az12', (SELECT count(*) FROM silver_demographics)
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', (SELECT count(*) FROM silver_categories)
UNION ALL SELECT 'gold', 'dim_customers', (SELECT count(*) FROM dim_customers)
UNION ALL SELECT 'gold', 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'gold', 'fact_sales', (SELECT count(*) FROM fact_sales)
