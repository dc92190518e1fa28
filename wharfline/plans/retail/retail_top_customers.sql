SELECT customer_id, sum(revenue)::DECIMAL(28, 2) AS total_revenue, sum(price)::DECIMAL(28, 2) AS total_price,
       sum(quantity)::BIGINT AS total_quantity
FROM {{customer_sales}}
GROUP BY customer_id
ORDER BY total_revenue DESC NULLS LAST, customer_id LIMIT 5
