SELECT origin_hub_city, count(*) AS staff_count, count(DISTINCT staff_full_name) AS people,
       count(DISTINCT staff_full_name) FILTER (age > 50) AS people_over_50
FROM {{fleet_silver_staff}}
GROUP BY origin_hub_city
