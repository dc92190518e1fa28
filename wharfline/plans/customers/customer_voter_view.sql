SELECT custid, fname || ' ' || lname AS fullname, age, if(age >= 18, 'yes', 'no') AS is_vote,
       CASE WHEN age < 18 THEN 'minor' WHEN age BETWEEN 18 AND 55 THEN 'midage' WHEN age > 55 THEN 'senior' END
           AS age_category,
       upper(profession) AS profession, DATE '2026-01-01' AS data_dt, 20260101 AS date_key, 'etl_user' AS created_by
FROM cust_master
