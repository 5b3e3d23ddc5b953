-- uses: fact_sales
-- Recency, frequency and monetary quartile scores per buying customer.
SELECT customer_key, recency_days, frequency, monetary,
    CAST(ntile(4) OVER (ORDER BY recency_days DESC, customer_key) AS INTEGER) AS r_score,
    CAST(ntile(4) OVER (ORDER BY frequency, customer_key) AS INTEGER) AS f_score,
    CAST(ntile(4) OVER (ORDER BY monetary, customer_key) AS INTEGER) AS m_score
FROM (
    SELECT customer_key, CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
        count(DISTINCT order_number) AS frequency,
        CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
    FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key
) per_customer
