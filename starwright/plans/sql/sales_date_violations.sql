-- Raw sales lines whose date has 8 characters but is no real day, one row per line and column.
SELECT *, 'sls_order_dt' AS column_name FROM crm_sales_details
WHERE sls_order_dt <> 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8 AND try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') IS NULL
UNION ALL
SELECT *, 'sls_ship_dt' FROM crm_sales_details
WHERE sls_ship_dt <> 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8 AND try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') IS NULL
UNION ALL
SELECT *, 'sls_due_dt' FROM crm_sales_details
WHERE sls_due_dt <> 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8 AND try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') IS NULL
