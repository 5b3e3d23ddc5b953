-- Short product keys shared by several full raw keys.
SELECT upper(rtrim(substring(prd_key, 7))) AS prd_key,
    count(DISTINCT upper(rtrim(prd_key))) AS raw_keys,
    count(*) FILTER (WHERE next_start IS NULL) AS current_rows
FROM (
    SELECT prd_key, lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key))
        ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST) AS next_start
    FROM crm_prd_info
) v
GROUP BY 1 HAVING count(DISTINCT upper(rtrim(prd_key))) > 1
