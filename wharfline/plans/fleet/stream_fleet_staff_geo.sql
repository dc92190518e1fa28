SELECT shipment_id, staff_full_name, age, role, origin_hub_city, latitude, longitude
FROM {{fleet_silver_staff}} JOIN {{fleet_silver_geotag}} ON city_name = origin_hub_city
