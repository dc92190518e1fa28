WITH lines AS (
    SELECT file_path, regexp_extract_all(',' || line, ',(''(?:~''|[^''])*''|[^,]*)', 1) AS raw
    FROM {{landed_lines}}
    WHERE feed = 'addresses' AND NOT starts_with(line, '#')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) > 1
), unquoted AS (
    SELECT file_path, [nullif(if(f[1] = '''', replace(f[2:-2], '~''', ''''), f), '') FOR f IN raw] AS fields FROM lines
)
SELECT file_path, CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN try_cast(fields[1] AS BIGINT) END AS eid,
       fields[2] AS ename, fields[3] AS address
FROM unquoted
