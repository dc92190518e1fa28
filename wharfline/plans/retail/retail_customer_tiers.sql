SELECT customer_id, sum(revenue)::DECIMAL(28, 2) AS total_revenue,
       CASE WHEN sum(revenue) >= 5000 THEN 'High Value' WHEN sum(revenue) >= 1000 THEN 'Mid Value' ELSE 'Low Value' END
           AS revenue_category
FROM {{customer_sales}}
GROUP BY customer_id
