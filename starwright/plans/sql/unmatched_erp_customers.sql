-- uses: silver_customers, silver_demographics, silver_locations
-- ERP rows whose conformed id matches no cleaned CRM customer number.
SELECT 'erp_cust_az12' AS table_name, upper(rtrim(cid)) AS cid, count(*) AS row_count
FROM silver_demographics d
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key)) = upper(rtrim(d.cid)))
GROUP BY 2
UNION ALL
SELECT 'erp_loc_a101', upper(rtrim(cid)), count(*)
FROM silver_locations l
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key)) = upper(rtrim(l.cid)))
GROUP BY 2
