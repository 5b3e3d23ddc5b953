-- uses: dim_customers, dim_products, fact_sales
-- Row counts of the three published gold tables.
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS row_count
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales)
