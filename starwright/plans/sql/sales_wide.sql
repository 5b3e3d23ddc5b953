-- uses: fact_sales, dim_customers, dim_products
-- Fact rows with customer and product attributes.
SELECT
    f.*,
    c.customer_number, c.country, c.gender,
    p.product_number, p.product_name, p.category, p.subcategory, p.product_line
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
