-- uses: customer_rows
-- Customer dimension with gender taken from CRM first, then ERP, then n/a.
SELECT
    row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
        last_name NULLS FIRST, gender NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
        birthdate NULLS FIRST, create_date NULLS FIRST) AS customer_key,
    customer_id, customer_number, first_name, last_name, gender, country, marital_status, birthdate, create_date
FROM (
    SELECT customer_id, customer_number, first_name, last_name,
        CASE WHEN crm_gender <> 'n/a' THEN crm_gender WHEN erp_gender IS NOT NULL THEN erp_gender ELSE 'n/a' END AS gender,
        country, marital_status, birthdate, create_date
    FROM customer_rows
) preferred
