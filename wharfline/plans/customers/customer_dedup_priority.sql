SELECT * FROM cust_master
QUALIFY row_number() OVER (
    PARTITION BY custid
    ORDER BY age DESC NULLS LAST, fname DESC NULLS LAST, lname DESC NULLS LAST, profession DESC NULLS LAST) = 1
