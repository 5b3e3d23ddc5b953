-- uses: silver_sales
-- Per order month: shipping delays and lines shipped early or late.
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
    count(*) AS line_count,
    count(sls_ship_dt) AS dated_lines,
    avg(sls_ship_dt - sls_order_dt) AS avg_days,
    CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_days,
    count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS shipped_before_order,
    count(*) FILTER (WHERE sls_ship_dt IS NOT NULL AND sls_due_dt < sls_ship_dt) AS shipped_after_due
FROM silver_sales WHERE sls_order_dt IS NOT NULL
GROUP BY 1
