SELECT file_path, fields[1] AS sales_id, fields[2] AS product_id, fields[3] AS region, fields[4] AS sales_amount,
       fields[5] AS sales_date
FROM {{landed_records}}
WHERE feed = 'branches' AND NOT is_header AND starts_with(string_split(file_path, '/')[-1], 'sales')
