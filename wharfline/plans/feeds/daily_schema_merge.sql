SELECT file_path,
       fields[list_position(header, 'custid')] AS custid,
       fields[list_position(header, 'name')] AS name,
       fields[list_position(header, 'age')] AS age,
       fields[list_position(header, 'profession')] AS profession,
       fields[list_position(header, 'lname')] AS lname
FROM {{landed_records}}
WHERE feed = 'daily' AND NOT is_header
