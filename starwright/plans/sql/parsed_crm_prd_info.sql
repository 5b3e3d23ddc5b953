-- Data lines of the prd_info.csv files split, typed and checked.
SELECT line_id, file_path, line_no, line,
    CASE WHEN fields[1] <> '' THEN CASE WHEN regexp_full_match(fields[1], '-?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END END AS prd_id,
        CASE WHEN fields[2] <> '' THEN fields[2] END AS prd_key,
        CASE WHEN fields[3] <> '' THEN fields[3] END AS prd_nm,
        CASE WHEN fields[4] <> '' THEN CASE WHEN regexp_full_match(fields[4], '-?[0-9]+') THEN TRY_CAST(fields[4] AS INTEGER) END END AS prd_cost,
        CASE WHEN fields[5] <> '' THEN fields[5] END AS prd_line,
        CASE WHEN fields[6] <> '' THEN CASE WHEN regexp_full_match(fields[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(fields[6] AS TIMESTAMP) END END AS prd_start_dt,
        CASE WHEN fields[7] <> '' THEN CASE WHEN regexp_full_match(fields[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(fields[7] AS TIMESTAMP) END END AS prd_end_dt,
    CASE WHEN len(fields) <> 7 THEN 'field_count'
         WHEN (fields[1] <> '' AND CASE WHEN regexp_full_match(fields[1], '-?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END IS NULL) OR (fields[4] <> '' AND CASE WHEN regexp_full_match(fields[4], '-?[0-9]+') THEN TRY_CAST(fields[4] AS INTEGER) END IS NULL) OR (fields[6] <> '' AND CASE WHEN regexp_full_match(fields[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(fields[6] AS TIMESTAMP) END IS NULL) OR (fields[7] <> '' AND CASE WHEN regexp_full_match(fields[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(fields[7] AS TIMESTAMP) END IS NULL) THEN 'bad_value'
         WHEN length(fields[1]) > 50 OR length(fields[2]) > 50 OR length(fields[3]) > 50 OR length(fields[4]) > 50 OR length(fields[5]) > 50 OR length(fields[6]) > 50 OR length(fields[7]) > 50 THEN 'too_long' END AS reason
FROM (
    SELECT line_id, file_path, line_no, line, string_split(text, ',') AS fields
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM extract_lines
          WHERE suffix(file_path, 'prd_info.csv') AND line_no <> 1) l
    WHERE text <> ''
) split
