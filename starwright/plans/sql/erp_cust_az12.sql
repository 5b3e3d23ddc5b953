-- uses: parsed_erp_cust_az12
-- The bronze erp_cust_az12 rows loaded from the delivery's lines (shadows the given table).
SELECT cid, bdate, gen FROM parsed_erp_cust_az12 WHERE reason IS NULL
