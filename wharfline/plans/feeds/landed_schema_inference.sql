WITH cells AS (
    SELECT feed, file_path, is_header, unnest(header) AS column_name, unnest(if(is_header, [], fields)) AS text
    FROM {{landed_records}}
    WHERE feed IN ('branches', 'daily', 'emp', 'regional', 'staff')
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN text END AS number,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE) END AS calendar_day
    FROM cells
)
SELECT feed, column_name,
       CASE count(text) WHEN 0 THEN 'string'
                        WHEN count(try_cast(whole AS INTEGER)) THEN 'int'
                        WHEN count(whole) THEN 'bigint'
                        WHEN count(number) THEN 'double'
                        WHEN count(calendar_day) THEN 'date'
                        ELSE 'string' END AS inferred_type,
       count(DISTINCT file_path) AS file_count, count(text) AS value_count
FROM typed
WHERE column_name <> ''
GROUP BY feed, column_name
