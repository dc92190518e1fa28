WITH numbers AS {{staff_numbers}}
SELECT ids.number AS shipment_id,
       CASE WHEN coalesce(first_name, last_name) IS NOT NULL THEN concat_ws(' ', first_name, last_name) END
           AS staff_full_name,
       try_cast(ages.number AS INTEGER) AS age,
       lower(role) AS role,
       array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(hub_location, ' ')], ' ') AS origin_hub_city,
       vehicle_type
FROM {{fleet_bronze_load}} AS staff
LEFT JOIN numbers AS ids ON ids.text = staff.shipment_id
LEFT JOIN numbers AS ages ON ages.text = staff.age
