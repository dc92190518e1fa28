-- The non-blank lines of all landed files.
WITH split AS (SELECT file_path, regexp_split_to_array(body, '\r?\n') AS lines FROM landing_files),
     numbered AS (SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
SELECT split_part(file_path, '/', 1) AS feed, * FROM numbered WHERE regexp_matches(line, '\S')
