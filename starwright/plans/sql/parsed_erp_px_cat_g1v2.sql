-- Data lines of the PX_CAT_G1V2.csv files split, typed and checked.
SELECT line_id, file_path, line_no, line,
    CASE WHEN fields[1] <> '' THEN fields[1] END AS id,
        CASE WHEN fields[2] <> '' THEN fields[2] END AS cat,
        CASE WHEN fields[3] <> '' THEN fields[3] END AS subcat,
        CASE WHEN fields[4] <> '' THEN fields[4] END AS maintenance,
    CASE WHEN len(fields) <> 4 THEN 'field_count'
         WHEN false THEN 'bad_value'
         WHEN length(fields[1]) > 50 OR length(fields[2]) > 50 OR length(fields[3]) > 50 OR length(fields[4]) > 50 THEN 'too_long' END AS reason
FROM (
    SELECT line_id, file_path, line_no, line, string_split(text, ',') AS fields
    FROM (SELECT *, regexp_replace(line, '\r$', '') AS text FROM extract_lines
          WHERE suffix(file_path, 'PX_CAT_G1V2.csv') AND line_no <> 1) l
    WHERE text <> ''
) split
