-- uses: parsed_crm_prd_info
-- The bronze crm_prd_info rows loaded from the delivery's lines (shadows the given table).
SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt FROM parsed_crm_prd_info WHERE reason IS NULL
