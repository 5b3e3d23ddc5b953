-- uses: fact_sales, dim_customers
-- Customers, sales and lines by age band at the load day and gender.
SELECT age_band, gender,
    count(DISTINCT customer_key) AS customers,
    CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
    count(*) AS line_count
FROM (
    SELECT f.customer_key, f.sales_amount, c.gender,
        CASE WHEN f.customer_key IS NULL OR c.birthdate IS NULL THEN 'unknown'
             WHEN extract(year FROM age(DATE '2025-01-01', c.birthdate)) < 25 THEN 'under 25'
             WHEN extract(year FROM age(DATE '2025-01-01', c.birthdate)) < 35 THEN '25-34'
             WHEN extract(year FROM age(DATE '2025-01-01', c.birthdate)) < 45 THEN '35-44'
             WHEN extract(year FROM age(DATE '2025-01-01', c.birthdate)) < 55 THEN '45-54'
             WHEN extract(year FROM age(DATE '2025-01-01', c.birthdate)) < 65 THEN '55-64'
             ELSE '65 and over' END AS age_band
    FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
) banded
GROUP BY age_band, gender
