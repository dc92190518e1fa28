SELECT file_path, id, name, age,
       fields[list_position(header, 'city_name')] AS city_name,
       fields[list_position(header, 'dept')] AS dept,
       fields[list_position(header, 'year')] AS year,
       fields[list_position(header, 'month')] AS month,
       fields[list_position(header, 'city')] AS city
FROM {{employee_records}}
