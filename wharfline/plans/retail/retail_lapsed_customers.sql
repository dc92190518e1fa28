SELECT customer_id, max(invoice_date) AS latest_invoice_date,
       ((SELECT max(invoice_date) FROM {{retail_load}}) - max(invoice_date))::INTEGER AS days_inactive
FROM {{customer_sales}}
GROUP BY customer_id
HAVING days_inactive > 90
