-- Data lines of the cust_info.csv files split, typed and checked.
SELECT line_id, file_path, line_no, line,
    CASE WHEN fields[1] <> '' THEN CASE WHEN regexp_full_match(fields[1], '-?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END END AS cst_id,
        CASE WHEN fields[2] <> '' THEN fields[2] END AS cst_key,
        CASE WHEN fields[3] <> '' THEN fields[3] END AS cst_firstname,
        CASE WHEN fields[4] <> '' THEN fields[4] END AS cst_lastname,
        CASE WHEN fields[5] <> '' THEN fields[5] END AS cst_marital_status,
        CASE WHEN fields[6] <> '' THEN fields[6] END AS cst_gndr,
        CASE WHEN fields[7] <> '' THEN CASE WHEN regexp_full_match(fields[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fields[7], '%Y-%m-%d') AS DATE) END END AS cst_create_date,
    CASE WHEN len(fields) <> 7 THEN 'field_count'
         WHEN (fields[1] <> '' AND CASE WHEN regexp_full_match(fields[1], '-?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END IS NULL) OR (fields[7] <> '' AND CASE WHEN regexp_full_match(fields[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fields[7], '%Y-%m-%d') AS DATE) END IS NULL) THEN 'bad_value'
         WHEN length(fields[1]) > 50 OR length(fields[2]) > 50 OR length(fields[3]) > 50 OR length(fields[4]) > 50 OR length(fields[5]) > 50 OR length(fields[6]) > 50 OR length(fields[7]) > 50 THEN 'too_long' END AS reason
FROM (
    SELECT line_id, file_path, line_no, line, string_split(text, ',') AS fields
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM extract_lines
          WHERE suffix(file_path, 'cust_info.csv') AND line_no <> 1) l
    WHERE text <> ''
) split
