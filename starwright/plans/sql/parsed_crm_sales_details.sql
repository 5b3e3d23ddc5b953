-- Data lines of the sales_details.csv files split, typed and checked.
SELECT line_id, file_path, line_no, line,
    CASE WHEN fields[1] <> '' THEN fields[1] END AS sls_ord_num,
        CASE WHEN fields[2] <> '' THEN fields[2] END AS sls_prd_key,
        CASE WHEN fields[3] <> '' THEN CASE WHEN regexp_full_match(fields[3], '-?[0-9]+') THEN TRY_CAST(fields[3] AS BIGINT) END END AS sls_cust_id,
        CASE WHEN fields[4] <> '' THEN CASE WHEN regexp_full_match(fields[4], '-?[0-9]+') THEN TRY_CAST(fields[4] AS INTEGER) END END AS sls_order_dt,
        CASE WHEN fields[5] <> '' THEN CASE WHEN regexp_full_match(fields[5], '-?[0-9]+') THEN TRY_CAST(fields[5] AS INTEGER) END END AS sls_ship_dt,
        CASE WHEN fields[6] <> '' THEN CASE WHEN regexp_full_match(fields[6], '-?[0-9]+') THEN TRY_CAST(fields[6] AS INTEGER) END END AS sls_due_dt,
        CASE WHEN fields[7] <> '' THEN CASE WHEN regexp_full_match(fields[7], '-?[0-9]+') THEN TRY_CAST(fields[7] AS INTEGER) END END AS sls_sales,
        CASE WHEN fields[8] <> '' THEN CASE WHEN regexp_full_match(fields[8], '-?[0-9]+') THEN TRY_CAST(fields[8] AS INTEGER) END END AS sls_quantity,
        CASE WHEN fields[9] <> '' THEN CASE WHEN regexp_full_match(fields[9], '-?[0-9]+') THEN TRY_CAST(fields[9] AS INTEGER) END END AS sls_price,
    CASE WHEN len(fields) <> 9 THEN 'field_count'
         WHEN (fields[3] <> '' AND CASE WHEN regexp_full_match(fields[3], '-?[0-9]+') THEN TRY_CAST(fields[3] AS BIGINT) END IS NULL) OR (fields[4] <> '' AND CASE WHEN regexp_full_match(fields[4], '-?[0-9]+') THEN TRY_CAST(fields[4] AS INTEGER) END IS NULL) OR (fields[5] <> '' AND CASE WHEN regexp_full_match(fields[5], '-?[0-9]+') THEN TRY_CAST(fields[5] AS INTEGER) END IS NULL) OR (fields[6] <> '' AND CASE WHEN regexp_full_match(fields[6], '-?[0-9]+') THEN TRY_CAST(fields[6] AS INTEGER) END IS NULL) OR (fields[7] <> '' AND CASE WHEN regexp_full_match(fields[7], '-?[0-9]+') THEN TRY_CAST(fields[7] AS INTEGER) END IS NULL) OR (fields[8] <> '' AND CASE WHEN regexp_full_match(fields[8], '-?[0-9]+') THEN TRY_CAST(fields[8] AS INTEGER) END IS NULL) OR (fields[9] <> '' AND CASE WHEN regexp_full_match(fields[9], '-?[0-9]+') THEN TRY_CAST(fields[9] AS INTEGER) END IS NULL) THEN 'bad_value'
         WHEN length(fields[1]) > 50 OR length(fields[2]) > 50 OR length(fields[3]) > 50 OR length(fields[4]) > 50 OR length(fields[5]) > 50 OR length(fields[6]) > 50 OR length(fields[7]) > 50 OR length(fields[8]) > 50 OR length(fields[9]) > 50 THEN 'too_long' END AS reason
FROM (
    SELECT line_id, file_path, line_no, line, string_split(text, ',') AS fields
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM extract_lines
          WHERE suffix(file_path, 'sales_details.csv') AND line_no <> 1) l
    WHERE text <> ''
) split
