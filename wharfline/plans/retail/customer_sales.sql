-- Each invoice beside each row of its customer.
SELECT *, price::DECIMAL(28, 2) * quantity AS revenue,
       CASE WHEN age < 20 THEN 'Teenager'
            WHEN age BETWEEN 20 AND 35 THEN 'Young Adults'
            WHEN age BETWEEN 36 AND 50 THEN 'Adults'
            WHEN age > 50 THEN 'Senior'
            ELSE 'Unknown' END AS age_group
FROM {{retail_load}} JOIN retail_customers USING (customer_id)
