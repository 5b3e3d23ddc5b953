-- uses: parsed_crm_cust_info
-- The bronze crm_cust_info rows loaded from the delivery's lines (shadows the given table).
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date FROM parsed_crm_cust_info WHERE reason IS NULL
