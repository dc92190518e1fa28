SELECT txn_date, count(*) AS row_count FROM {{dated_purchases}} GROUP BY txn_date
