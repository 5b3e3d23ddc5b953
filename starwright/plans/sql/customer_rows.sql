-- uses: silver_customers, silver_demographics, silver_locations
-- Customers joined to demographics and locations, before numbering.
SELECT
    c.cst_id AS customer_id,
    c.cst_key AS customer_number,
    c.cst_firstname AS first_name,
    c.cst_lastname AS last_name,
    CASE WHEN c.cst_gndr <> 'n/a' THEN coalesce(d.gen, 'n/a') ELSE d.gen END AS gender,
    l.cntry AS country,
    c.cst_marital_status AS marital_status,
    d.bdate AS birthdate,
    c.cst_create_date AS create_date,
    c.cst_gndr AS crm_gender,
    d.gen AS erp_gender
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
