-- uses: fact_sales
SELECT a.product_key AS product_key_a, b.product_key AS product_key_b, count(*) AS order_count
FROM (SELECT DISTINCT order_number, product_key FROM fact_sales WHERE product_key IS NOT NULL) a
JOIN (SELECT DISTINCT order_number, product_key FROM fact_sales WHERE product_key IS NOT NULL) b
  ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key
HAVING count(*) >= 10
