-- uses: parsed_crm_cust_info
-- Well-formed lines of the cust_info.csv files as typed bronze rows.
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date FROM parsed_crm_cust_info WHERE reason IS NULL
