SELECT month(invoice_date)::INTEGER AS month, sum(price::DECIMAL(28, 2) * quantity)::DECIMAL(28, 2) AS revenue,
       sum(quantity)::BIGINT AS total_quantity, sum(price)::DECIMAL(28, 2) AS total_price
FROM {{retail_load}}
WHERE lower(category) = 'clothing'
GROUP BY 1
