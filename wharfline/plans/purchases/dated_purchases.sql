-- Every purchase with its date read.
SELECT *, CASE WHEN regexp_full_match(txndt, '\d\d-\d\d-\d{4}') THEN try_strptime(txndt, '%m-%d-%Y')::DATE END AS txn_date
FROM purchases
