SELECT age_group, month, day_of_week, sum(revenue)::DECIMAL(28, 2) AS total_revenue
FROM {{retail_master_dataset}}
GROUP BY ALL
