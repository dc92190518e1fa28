SELECT shipment_id, first_name, last_name, age, role,
       NULL::VARCHAR AS hub_location, NULL::VARCHAR AS vehicle_type, 'system1' AS data_source
FROM staff_legacy
UNION ALL
SELECT shipment_id::VARCHAR, first_name, last_name, age, role, hub_location, vehicle_type, 'system2'
FROM staff_modern
