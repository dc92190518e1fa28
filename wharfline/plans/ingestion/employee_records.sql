-- The records of the employee feed, with the three fields that it started with.
WITH texts AS (
    SELECT *, fields[list_position(header, 'id')] AS id_text, fields[list_position(header, 'age')] AS age_text
    FROM {{landed_records}} WHERE feed = 'emp' AND NOT is_header
)
SELECT file_path, header, fields,
       CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN try_cast(id_text AS BIGINT) END AS id,
       fields[list_position(header, 'name')] AS name,
       CASE WHEN regexp_full_match(age_text, '[+-]?[0-9]+') THEN try_cast(age_text AS INTEGER) END AS age
FROM texts
