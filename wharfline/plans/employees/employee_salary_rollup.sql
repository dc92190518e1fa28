SELECT (grouping(dept) + grouping(age))::INTEGER AS level, dept, age, count(*) AS employee_count,
       sum(salary)::BIGINT AS total_salary
FROM employees
GROUP BY ROLLUP (dept, age) HAVING count(*) > 0
