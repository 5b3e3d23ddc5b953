-- uses: parsed_erp_loc_a101
-- The bronze erp_loc_a101 rows loaded from the delivery's lines (shadows the given table).
SELECT cid, cntry FROM parsed_erp_loc_a101 WHERE reason IS NULL
