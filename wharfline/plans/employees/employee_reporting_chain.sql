WITH RECURSIVE reached (eid, top_eid, depth) AS (
    SELECT eid, eid, 0 FROM employees WHERE mid IS NULL OR mid NOT IN (SELECT eid FROM employees)
    UNION ALL
    SELECT employees.eid, top_eid, depth + 1 FROM reached JOIN employees ON employees.mid = reached.eid
)
SELECT eid, top_eid, depth, top_eid IS NULL AS in_loop FROM employees LEFT JOIN reached USING (eid)
