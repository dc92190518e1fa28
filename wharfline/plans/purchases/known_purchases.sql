-- The purchases of listed customers, with exact amounts.
SELECT * REPLACE (try_cast(amt::VARCHAR AS DECIMAL(18, 2)) AS amt)
FROM {{dated_purchases}}
WHERE custid IN (SELECT custid FROM cust_master)
