SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cust_master)) AS distinct_rows,
       count(DISTINCT custid) AS distinct_ids,
       (SELECT count(*) FROM (SELECT 1 FROM cust_master GROUP BY custid HAVING count(custid) > 1)) AS repeated_ids,
       count(*) - count(custid) AS null_id_rows
FROM cust_master
