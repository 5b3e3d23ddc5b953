-- uses: parsed_crm_sales_details
-- Well-formed lines of the sales_details.csv files as typed bronze rows.
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price FROM parsed_crm_sales_details WHERE reason IS NULL
