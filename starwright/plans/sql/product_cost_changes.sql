-- Cost change between consecutive versions of each full raw product key.
SELECT prd_id,
    substring(prd_key, 7) AS prd_key,
    CAST(prd_start_dt AS DATE) AS prd_start_dt,
    coalesce(prd_cost, 0) AS prd_cost,
    lag(coalesce(prd_cost, 0)) OVER w AS prev_cost,
    coalesce(prd_cost, 0) - lag(coalesce(prd_cost, 0)) OVER w AS cost_change
FROM crm_prd_info
WINDOW w AS (PARTITION BY upper(rtrim(prd_key)) ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST)
