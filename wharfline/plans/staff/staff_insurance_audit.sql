SELECT first_name, last_name,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(hub_location, ' ')], ' ') AS origin_hub_city,
       max(number) AS highest_age, count(*) FILTER (lower(role) = 'driver') > 0 AS drives, count(*) AS records
FROM {{fleet_bronze_load}} LEFT JOIN {{staff_numbers}} ON text = age
WHERE first_name IS NOT NULL OR last_name IS NOT NULL
GROUP BY 1, 2, 3
HAVING max(number) > 50
