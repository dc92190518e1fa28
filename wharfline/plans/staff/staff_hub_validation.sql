WITH hubs AS (
    SELECT array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(hub_location, ' ')], ' ') AS origin_hub_city,
           count(*) AS staff_rows
    FROM staff_modern GROUP BY 1
), places AS (
    SELECT DISTINCT city_name, latitude, longitude FROM {{fleet_silver_geotag}}
)
SELECT origin_hub_city, staff_rows, count(city_name) > 0 AS is_listed, count(city_name) AS positions
FROM hubs LEFT JOIN places ON city_name = origin_hub_city
GROUP BY origin_hub_city, staff_rows
