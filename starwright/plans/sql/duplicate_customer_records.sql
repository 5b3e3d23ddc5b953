-- Customer ids delivered in several records.
WITH d AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date, count(*) AS n
    FROM crm_cust_info WHERE cst_id IS NOT NULL
    GROUP BY ALL
), per_id AS (
    SELECT cst_id, CAST(sum(n) AS BIGINT) AS record_count, count(*) AS distinct_rows,
        CAST(coalesce(sum(n) FILTER (WHERE cst_create_date IS NULL), 0) AS BIGINT) AS null_dates,
        min(cst_create_date) AS first_date, max(cst_create_date) AS last_date
    FROM d GROUP BY cst_id
)
SELECT p.cst_id, p.record_count, p.distinct_rows, p.null_dates, p.first_date, p.last_date,
    (SELECT count(*) FROM d WHERE d.cst_id = p.cst_id AND d.cst_create_date = p.last_date) >= 2 AS tied_latest
FROM per_id p WHERE p.record_count > 1
