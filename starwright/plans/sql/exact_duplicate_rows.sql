-- Rows, distinct whole rows and repeated rows of each source table.
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows FROM (
    SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS row_count,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_cust_info)) AS distinct_rows
    UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_prd_info))
    UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM (SELECT DISTINCT * FROM crm_sales_details))
    UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_loc_a101))
    UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_cust_az12))
    UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_px_cat_g1v2))
) counted
