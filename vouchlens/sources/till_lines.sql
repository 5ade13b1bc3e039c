-- The data lines of the till files, split into fields, beside their file's header.
WITH files AS (
    SELECT file_name,
           list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
                       lambda line: line != '') AS lines
    FROM payment_files
), numbered AS (
    SELECT file_name, string_split(lower(lines[1]), ',') AS header,
           unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM files
)
SELECT file_name, header, record_no::INTEGER AS record_no, string_split(line, ',') AS fields FROM numbered
