-- Raw code values that decode to n/a, per table and column.
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
            cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
            cst_marital_status NULLS FIRST, cst_gndr NULLS FIRST) AS rn
        FROM crm_cust_info WHERE cst_id IS NOT NULL) r
    WHERE rn = 1
)
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS raw_value, count(*) AS row_count
FROM kept WHERE coalesce(upper(trim(cst_marital_status)), '') NOT IN ('S', 'M') GROUP BY 3
UNION ALL
SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, count(*) FROM kept
WHERE coalesce(upper(trim(cst_gndr)), '') NOT IN ('F', 'M') GROUP BY 3
UNION ALL
SELECT 'crm_prd_info', 'prd_line', prd_line, count(*) FROM crm_prd_info
WHERE coalesce(upper(trim(prd_line)), '') NOT IN ('M', 'R', 'S', 'T') GROUP BY 3
UNION ALL
SELECT 'erp_cust_az12', 'gen', gen, count(*) FROM erp_cust_az12
WHERE coalesce(upper(trim(gen)), '') NOT IN ('F', 'FEMALE', 'M', 'MALE') GROUP BY 3
UNION ALL
SELECT 'erp_loc_a101', 'cntry', cntry, count(*) FROM erp_loc_a101
WHERE trim(cntry) IS NULL OR trim(cntry) = '' GROUP BY 3
