SELECT step_no, mode, step_no = 2 AS failed, copies * (SELECT count(*) FROM cust_master) AS row_count
FROM (VALUES (1, 'error', 1), (2, 'error', 1), (3, 'ignore', 1), (4, 'append', 2), (5, 'overwrite', 1))
    AS steps (step_no, mode, copies)
