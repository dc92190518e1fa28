WITH paid AS (SELECT eid, ename, dept, salary FROM employees WHERE salary IS NOT NULL)
SELECT 'highest' AS side, * FROM paid QUALIFY dense_rank() OVER (PARTITION BY dept ORDER BY salary DESC) = 2
UNION ALL
SELECT 'lowest', * FROM paid QUALIFY dense_rank() OVER (PARTITION BY dept ORDER BY salary) = 2
