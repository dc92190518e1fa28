SELECT unnest(['csv', 'json', 'xml', 'parquet', 'orc', 'table']) AS target,
       custid, nullif(fname, '') AS fname, nullif(lname, '') AS lname, age, nullif(profession, '') AS profession
FROM cust_master
