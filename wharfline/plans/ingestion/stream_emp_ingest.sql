SELECT file_path, id, name, age FROM {{employee_records}}
