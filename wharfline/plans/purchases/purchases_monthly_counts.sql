SELECT year(txn_date)::INTEGER AS year, month(txn_date)::INTEGER AS month, count(*) AS purchase_count
FROM {{known_purchases}}
GROUP BY ALL
