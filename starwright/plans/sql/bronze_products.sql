-- uses: parsed_crm_prd_info
-- Well-formed lines of the prd_info.csv files as typed bronze rows.
SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt FROM parsed_crm_prd_info WHERE reason IS NULL
