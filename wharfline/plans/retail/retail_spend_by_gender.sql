SELECT gender, avg(price)::DOUBLE AS avg_price, avg(revenue)::DOUBLE AS avg_transaction_value,
       sum(revenue)::DECIMAL(28, 2) AS total_revenue, count(*) AS transaction_count
FROM {{customer_sales}}
GROUP BY gender
