SELECT custid, count(*) AS row_count, count(DISTINCT row(fname, lname, age, profession)) AS variant_count
FROM cust_master
GROUP BY custid
HAVING custid IS NULL OR count(*) > 1
