-- uses: dim_products, fact_sales
-- Per current product: sales, quantity, buyers, margin and rank within category.
SELECT product_key, product_number, category, total_sales, total_quantity, buyer_count, margin,
    CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
FROM (
    SELECT p.product_key, p.product_number, p.category,
        CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
        CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity,
        count(DISTINCT f.customer_key) AS buyer_count,
        CAST(coalesce(sum(f.sales_amount), 0) - coalesce(sum(f.quantity), 0) * p.product_cost AS BIGINT) AS margin
    FROM dim_products p LEFT JOIN fact_sales f ON f.product_key = p.product_key
    GROUP BY p.product_key, p.product_number, p.category, p.product_cost
) per_product
