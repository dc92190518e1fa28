SELECT invoice_no, customer_id, gender, age, age_group, payment_method, category, shopping_mall,
       coalesce(quantity, 0) AS quantity, coalesce(price, 0)::DECIMAL(10, 2) AS price,
       coalesce(revenue, 0)::DECIMAL(28, 2) AS revenue, invoice_date, month(invoice_date)::INTEGER AS month,
       (dayofweek(invoice_date) + 1)::INTEGER AS day_of_week
FROM {{customer_sales}}
