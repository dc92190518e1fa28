SELECT file_path,
       CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN try_cast(fields[1] AS BIGINT) END AS custid,
       fields[2] AS fname, fields[3] AS lname,
       CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN try_cast(fields[4] AS INTEGER) END AS age,
       fields[5] AS profession,
       CASE WHEN len(fields) <> 5 OR (fields[1] IS NOT NULL AND custid IS NULL) OR (fields[4] IS NOT NULL AND age IS NULL)
            THEN line END AS error_rec
FROM {{landed_records}}
WHERE feed = 'customers'
