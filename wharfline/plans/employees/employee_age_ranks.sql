SELECT eid, dept, age, rank() OVER oldest_first AS age_rank, dense_rank() OVER oldest_first AS age_level
FROM employees
WINDOW oldest_first AS (ORDER BY age DESC NULLS LAST)
