-- uses: fact_sales_as_of, product_history
SELECT
    order_month, category, total_sales, costed_sales, total_cost,
    costed_sales - total_cost AS margin,
    CASE WHEN costed_sales <> 0 THEN (costed_sales - total_cost) / costed_sales::DOUBLE END AS margin_rate
FROM (
    SELECT
        date_trunc('month', f.order_date)::DATE AS order_month,
        h.category,
        coalesce(sum(f.sales_amount), 0)::BIGINT AS total_sales,
        coalesce(sum(f.sales_amount) FILTER (WHERE f.quantity IS NOT NULL AND f.product_cost IS NOT NULL), 0)::BIGINT AS costed_sales,
        coalesce(sum(f.quantity::BIGINT * f.product_cost) FILTER (WHERE f.sales_amount IS NOT NULL), 0)::BIGINT AS total_cost
    FROM fact_sales_as_of f
    LEFT JOIN product_history h ON f.product_key = h.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY ALL
) months
