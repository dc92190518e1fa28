SELECT eid, dept, salary, min(salary) OVER department AS min_salary, max(salary) OVER department AS max_salary,
       try_cast(sum(salary) OVER department AS BIGINT) AS sum_salary, avg(salary) OVER department AS avg_salary,
       CASE sign(salary::HUGEINT * count(salary) OVER department - sum(salary) OVER department)
            WHEN 1 THEN 'higher' WHEN -1 THEN 'lower' WHEN 0 THEN 'equal' END AS versus_avg
FROM employees
WINDOW department AS (PARTITION BY dept)
