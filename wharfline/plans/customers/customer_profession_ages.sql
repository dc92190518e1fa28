SELECT CASE WHEN trim(profession, ' ') <> '' THEN lower(trim(profession, ' ')) ELSE 'unknown' END AS profession,
       CASE WHEN age > 55 THEN 'senior' WHEN age >= 18 THEN 'midage' WHEN age < 18 THEN 'minor' END AS age_category,
       count(*) AS customer_count, min(age) AS youngest, max(age) AS oldest, avg(age) AS mean_age
FROM cust_master GROUP BY 1, 2
