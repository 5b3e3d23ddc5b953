-- uses: silver_products, silver_categories
-- Every product version joined to its category, before numbering.
SELECT
    p.prd_id AS product_id,
    p.prd_key AS product_number,
    p.prd_nm AS product_name,
    p.cat_id AS category_id,
    p.prd_cost AS product_cost,
    p.prd_line AS product_line,
    c.cat AS category,
    c.subcat AS subcategory,
    c.maintenance,
    p.prd_start_dt AS start_date,
    p.prd_end_dt AS end_date
FROM silver_products p
LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id)) = upper(rtrim(c.id))
