-- Data lines of the CUST_AZ12.csv files split, typed and checked.
SELECT line_id, file_path, line_no, line,
    CASE WHEN fields[1] <> '' THEN fields[1] END AS cid,
        CASE WHEN fields[2] <> '' THEN CASE WHEN regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fields[2], '%Y-%m-%d') AS DATE) END END AS bdate,
        CASE WHEN fields[3] <> '' THEN fields[3] END AS gen,
    CASE WHEN len(fields) <> 3 THEN 'field_count'
         WHEN (fields[2] <> '' AND CASE WHEN regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fields[2], '%Y-%m-%d') AS DATE) END IS NULL) THEN 'bad_value'
         WHEN length(fields[1]) > 50 OR length(fields[2]) > 50 OR length(fields[3]) > 50 THEN 'too_long' END AS reason
FROM (
    SELECT line_id, file_path, line_no, line, string_split(text, ',') AS fields
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM extract_lines
          WHERE suffix(file_path, 'CUST_AZ12.csv') AND line_no <> 1) l
    WHERE text <> ''
) split
