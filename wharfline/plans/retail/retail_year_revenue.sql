SELECT 2022 AS year, sum(revenue)::DECIMAL(28, 2) AS total_revenue
FROM {{customer_sales}}
WHERE year(invoice_date) = 2022
