SELECT state, city,
       sum(amt) FILTER (spendby = 'cash')::DECIMAL(28, 2) AS cash,
       sum(amt) FILTER (spendby = 'credit')::DECIMAL(28, 2) AS credit,
       sum(amt) FILTER (spendby = 'voucher')::DECIMAL(28, 2) AS voucher
FROM {{known_purchases}}
GROUP BY state, city
