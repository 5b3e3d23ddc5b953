-- uses: parsed_erp_loc_a101
-- Well-formed lines of the LOC_A101.csv files as typed bronze rows.
SELECT cid, cntry FROM parsed_erp_loc_a101 WHERE reason IS NULL
