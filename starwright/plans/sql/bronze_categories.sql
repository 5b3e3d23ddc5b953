-- uses: parsed_erp_px_cat_g1v2
-- Well-formed lines of the PX_CAT_G1V2.csv files as typed bronze rows.
SELECT id, cat, subcat, maintenance FROM parsed_erp_px_cat_g1v2 WHERE reason IS NULL
