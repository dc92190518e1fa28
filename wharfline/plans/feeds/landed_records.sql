-- Each line's fields, empty ones as null, beside the names in the first line of its file.
SELECT *, [nullif(field, '') FOR field IN string_split(line, ',')] AS fields,
       string_split(first_value(line) OVER in_file, ',') AS header, row_number() OVER in_file = 1 AS is_header
FROM {{landed_lines}}
WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
