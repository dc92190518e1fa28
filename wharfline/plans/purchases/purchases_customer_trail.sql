WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY custid ORDER BY txn_date NULLS FIRST, txnid NULLS FIRST, amt NULLS FIRST) AS purchase_no
    FROM {{known_purchases}}
)
SELECT custid, purchase_no, txnid, txn_date, amt,
       lag(amt) OVER trail AS previous_amt, lead(amt) OVER trail AS next_amt,
       lag(amt, 2, 0) OVER trail AS second_previous_amt, lead(amt, 2, 0) OVER trail AS second_next_amt,
       first_value(amt) OVER trail AS first_amt, last_value(amt) OVER trail AS last_amt,
       (sum(amt) OVER (PARTITION BY custid ORDER BY txn_date NULLS FIRST))::DECIMAL(28, 2) AS running_total
FROM numbered
WINDOW trail AS (PARTITION BY custid ORDER BY purchase_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
