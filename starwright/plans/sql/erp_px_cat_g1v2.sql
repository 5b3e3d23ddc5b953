-- uses: parsed_erp_px_cat_g1v2
-- The bronze erp_px_cat_g1v2 rows loaded from the delivery's lines (shadows the given table).
SELECT id, cat, subcat, maintenance FROM parsed_erp_px_cat_g1v2 WHERE reason IS NULL
