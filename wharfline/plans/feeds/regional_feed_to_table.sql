WITH texts AS (
    SELECT fields[list_position(header, 'cid')] AS cid, fields[list_position(header, 'age')] AS age,
           fields[list_position(header, 'fname')] || ' ' || fields[list_position(header, 'lname')] AS fullname,
           fields[list_position(header, 'prof')] AS prof,
           string_split(split_part(string_split(file_path, '/')[-1], '.', 1), '_') AS name_parts
    FROM {{landed_records}} WHERE feed = 'regional' AND NOT is_header
)
SELECT CASE WHEN regexp_full_match(cid, '[+-]?[0-9]+') THEN try_cast(cid AS BIGINT) END AS cid, fullname,
       CASE WHEN regexp_full_match(age, '[+-]?[0-9]+') THEN try_cast(age AS INTEGER) END AS age, prof,
       DATE '2026-01-01' AS load_dt, name_parts[2] AS source, name_parts[3] AS data_dt, 'etl_user' AS created_by
FROM texts
