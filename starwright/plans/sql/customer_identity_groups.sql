-- Customer ids grouped through shared ids and customer numbers (transitive closure).
WITH RECURSIVE edges AS (
    SELECT DISTINCT 'i:' || CAST(cst_id AS VARCHAR) AS a, 'k:' || upper(trim(cst_key)) AS b
    FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_key IS NOT NULL
), links AS (
    SELECT a, b FROM edges UNION SELECT b, a FROM edges
), reach(src, dst) AS (
    SELECT a, a FROM links
    UNION
    SELECT r.src, l.b FROM reach r JOIN links l ON r.dst = l.a
), ids AS (
    SELECT DISTINCT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL
)
SELECT ids.cst_id,
    coalesce(min(CASE WHEN r.dst LIKE 'i:%' THEN CAST(substring(r.dst, 3) AS BIGINT) END), ids.cst_id) AS group_id,
    greatest(count(DISTINCT CASE WHEN r.dst LIKE 'i:%' THEN r.dst END), 1) AS group_size,
    count(DISTINCT CASE WHEN r.dst LIKE 'k:%' THEN r.dst END) AS key_count
FROM ids LEFT JOIN reach r ON r.src = 'i:' || CAST(ids.cst_id AS VARCHAR)
GROUP BY ids.cst_id
