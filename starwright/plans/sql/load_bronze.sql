-- uses: parsed_crm_cust_info, parsed_crm_prd_info, parsed_crm_sales_details, parsed_erp_loc_a101, parsed_erp_cust_az12, parsed_erp_px_cat_g1v2
-- Lines loaded and lines rejected per bronze table.
SELECT 'crm_cust_info' AS table_name, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM parsed_crm_cust_info
UNION ALL
SELECT 'crm_prd_info' AS table_name, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM parsed_crm_prd_info
UNION ALL
SELECT 'crm_sales_details' AS table_name, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM parsed_crm_sales_details
UNION ALL
SELECT 'erp_loc_a101' AS table_name, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM parsed_erp_loc_a101
UNION ALL
SELECT 'erp_cust_az12' AS table_name, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM parsed_erp_cust_az12
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM parsed_erp_px_cat_g1v2
