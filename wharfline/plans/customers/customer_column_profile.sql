WITH declared (column_name, data_type) AS (
    VALUES ('custid', 'bigint'), ('fname', 'string'), ('lname', 'string'), ('age', 'int'), ('profession', 'string')
), cells AS (
    SELECT 'custid' AS name, custid::VARCHAR AS text, custid AS number FROM cust_master
    UNION ALL SELECT 'fname', fname, NULL FROM cust_master
    UNION ALL SELECT 'lname', lname, NULL FROM cust_master
    UNION ALL SELECT 'age', age::VARCHAR, age FROM cust_master
    UNION ALL SELECT 'profession', profession, NULL FROM cust_master
)
SELECT column_name, data_type, count(text) AS filled_count, count(name) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       coalesce(min(number)::VARCHAR, min(text)) AS min_value, coalesce(max(number)::VARCHAR, max(text)) AS max_value,
       avg(number) AS mean, stddev_samp(number) AS stddev
FROM declared LEFT JOIN cells ON name = column_name
GROUP BY column_name, data_type
