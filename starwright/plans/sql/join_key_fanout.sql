-- uses: silver_sales, dim_products, dim_customers
-- Lookup keys matching several dimension rows, with the sales lines they multiply.
SELECT 'dim_products' AS dimension, k.lookup_key, k.matches,
    (SELECT count(*) FROM silver_sales s WHERE upper(rtrim(s.sls_prd_key)) = k.lookup_key) AS sales_lines
FROM (SELECT upper(rtrim(product_number)) AS lookup_key, count(*) AS matches FROM dim_products
      WHERE product_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1) k
UNION ALL
SELECT 'dim_customers', k.lookup_key, k.matches,
    (SELECT count(*) FROM silver_sales s WHERE CAST(s.sls_cust_id AS VARCHAR) = k.lookup_key)
FROM (SELECT CAST(customer_id AS VARCHAR) AS lookup_key, count(*) AS matches FROM dim_customers
      WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) k
