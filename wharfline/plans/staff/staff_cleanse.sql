SELECT DISTINCT
       shipment_id, first_name AS staff_first_name, last_name AS staff_last_name, lower(role) AS role,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(hub_location, ' ')], ' ') AS origin_hub_city,
       coalesce(CASE WHEN regexp_full_match(age, ' *[+-]?[0-9]+ *') THEN try_cast(age AS INTEGER) END, -1) AS age,
       CASE vehicle_type WHEN 'truck' THEN 'LMV' WHEN 'bike' THEN 'TwoWheeler' ELSE coalesce(vehicle_type, 'UNKNOWN') END
           AS vehicle_type,
       data_source
FROM {{fleet_bronze_load}}
WHERE shipment_id IS NOT NULL AND role IS NOT NULL AND coalesce(first_name, last_name) IS NOT NULL
