SELECT category, payment_method, count(*) AS transaction_count,
       count(*) = max(count(*)) OVER (PARTITION BY category) AS is_most_popular
FROM {{customer_sales}}
GROUP BY category, payment_method
