SELECT eid, dept, salary, age,
       (rank() OVER by_salary)::INTEGER AS salary_rank,
       (dense_rank() OVER by_salary)::INTEGER AS salary_level,
       (row_number() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST, age NULLS FIRST, eid))::INTEGER AS position
FROM employees
WINDOW by_salary AS (PARTITION BY dept ORDER BY salary DESC NULLS LAST)
