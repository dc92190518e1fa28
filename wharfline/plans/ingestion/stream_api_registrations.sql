WITH responses AS (
    SELECT file_path, json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.data') AS text
    FROM landing_files WHERE starts_with(file_path, 'api/')
), members AS (
    SELECT file_path, json_extract_string(
        CASE WHEN json_valid(text) THEN text END,
        ['$.uid', '$.user.name', '$.user.email', '$.user.location', '$.user.registered']) AS found
    FROM responses
)
SELECT file_path, found[1] AS uid, found[2] AS user_name, found[3] AS user_email, found[4] AS user_location,
       CASE WHEN regexp_matches(found[5], 'T([01]\d|2[0-3]):.*[Z+-]') THEN try_cast(found[5] AS TIMESTAMPTZ) END
           AS user_registered_ts
FROM members
