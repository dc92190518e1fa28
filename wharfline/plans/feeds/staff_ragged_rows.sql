SELECT file_path, max(len(header))::INTEGER AS expected_fields, count(*) FILTER (NOT is_header) AS data_rows,
       count(*) FILTER (len(fields) < len(header)) AS short_rows,
       count(*) FILTER (len(fields) > len(header)) AS long_rows
FROM landing_files LEFT JOIN {{landed_records}} USING (file_path)
WHERE starts_with(file_path, 'staff/')
GROUP BY file_path
