SELECT eid, ename, subjects[1] || ' ' || subjects[2] AS fav_subjects, address.street, address.city, address.pin,
       marks['maths'] AS maths_mark
FROM employees
