-- uses: silver_products
-- Category ids derived from product keys that no category row carries.
SELECT upper(rtrim(cat_id)) AS cat_id, count(*) AS product_rows, count(*) FILTER (WHERE prd_end_dt IS NULL) AS current_rows
FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 c WHERE upper(rtrim(c.id)) = upper(rtrim(p.cat_id)))
GROUP BY 1
