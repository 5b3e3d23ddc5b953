-- uses: parsed_erp_cust_az12
-- Well-formed lines of the CUST_AZ12.csv files as typed bronze rows.
SELECT cid, bdate, gen FROM parsed_erp_cust_az12 WHERE reason IS NULL
