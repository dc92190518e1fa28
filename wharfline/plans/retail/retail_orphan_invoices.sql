SELECT customer_id, count(*) AS transaction_count
FROM retail_invoices AS invoice
WHERE NOT EXISTS (SELECT 1 FROM retail_customers AS known WHERE known.customer_id = invoice.customer_id)
GROUP BY customer_id
