WITH listed AS (
    SELECT *, [
        coalesce(header[place], '_c' || (place - 1)) || '=' || fields[place]
        FOR place IN range(1, len(fields) + 1)
        IF CASE header[place] WHEN 'id' THEN id IS NULL WHEN 'age' THEN age IS NULL WHEN 'name' THEN false ELSE true END
    ] AS entries
    FROM {{employee_records}}
)
SELECT file_path, id, name, age, list_aggregate(entries, 'string_agg', ';') AS rescued_data FROM listed
