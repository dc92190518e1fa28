SELECT staff_full_name, origin_hub_city, count(known.shipment_id) > 0 AS has_shipment
FROM {{fleet_silver_staff}} AS staff
LEFT JOIN {{fleet_silver_shipments}} AS known ON known.shipment_id = staff.shipment_id
WHERE role = 'driver' AND staff_full_name IS NOT NULL
GROUP BY staff_full_name, origin_hub_city
