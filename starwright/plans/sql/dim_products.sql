-- uses: product_rows
-- Current products numbered by normalised short key, ties by the other columns.
SELECT
    row_number() OVER (ORDER BY upper(rtrim(product_number)) NULLS FIRST, product_id NULLS FIRST,
        product_number NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, product_cost NULLS FIRST,
        product_line NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST,
        start_date NULLS FIRST, end_date NULLS FIRST) AS product_key,
    product_id, product_number, product_name, category_id, product_cost, product_line, category, subcategory,
    maintenance, start_date, end_date
FROM product_rows
WHERE end_date IS NULL
