WITH counted AS (
    SELECT *, list_count([custid::VARCHAR, fname, lname, age::VARCHAR, profession]) AS filled FROM cust_master
), kept AS (
    SELECT 'any' AS policy, * FROM counted WHERE filled = 5
    UNION ALL SELECT 'all', * FROM counted WHERE filled > 0
    UNION ALL SELECT 'any_key', * FROM counted WHERE custid IS NOT NULL AND age IS NOT NULL
    UNION ALL SELECT 'all_key', * FROM counted WHERE custid IS NOT NULL OR age IS NOT NULL
    UNION ALL SELECT 'at_least_2', * FROM counted WHERE filled >= 2
)
SELECT * EXCLUDE (filled) FROM kept
