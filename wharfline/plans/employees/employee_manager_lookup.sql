SELECT employee.eid, employee.ename, coalesce(boss.ename, 'level-1') AS manager, employee.dept
FROM employees AS employee LEFT JOIN employees AS boss ON boss.eid = employee.mid
