SELECT custid, coalesce(fname, 'N/A') AS first_name, coalesce(lname, 'N/A') AS last_name, coalesce(age, 0) AS age,
       lower(CASE profession WHEN 'Actor' THEN 'Film Actor' WHEN 'Pilot' THEN 'Air Pilot' ELSE profession END)
           AS profession
FROM cust_master
